"""Language identification by held-out accuracy; secrets against plain patterns."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from reviewsense.llm import language, secrets
from reviewsense.llm.spans import span_digest

SYLLABLES = {"en": ["the", "ing", "and", "th", "er"], "de": ["sch", "ung", "ein", "ü", "ber"], "fr": ["eau", "é", "qu", "ou", "la"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_texts_with_wrong_declarations(spark):
    rng = random.Random(10)
    truth, rows = {}, []
    for i in range(600):
        truth[i] = rng.choice(list(SYLLABLES))
        declared = truth[i] if rng.random() < 0.85 else rng.choice([None, "en", "EN-us", "fr", "??"])
        rows.append((i, prose(rng, truth[i], rng.randint(3, 60)), declared, rng.choice([None, f"{truth[i]}.example.{truth[i]}", "x.org"])))
    # no text of its own: declaration, host and suffix decide the name, but nothing is kept
    rows += [(1000, None, "fr", "fr.example.fr"), (1001, " 12 %%", None, None), (1002, "", "de", "new.example.de")]
    texts = spark.createDataFrame(rows, "key long, text string, declared string, host string")
    got = {r["key"]: r for r in language.identify(texts).collect()}
    assert len(got) == len(rows)
    right = sum(got[i]["lang"] == truth[i] for i in truth)
    assert right >= 0.98 * len(truth)
    assert [got[i]["kept"] for i in (1000, 1001, 1002)] == [False] * 3
    assert (got[1000]["lang"], got[1002]["lang"]) == ("fr", "de")
    assert language.identify(texts.limit(0)).count() == 0
    assert language.identify(texts.withColumn("declared", F.lit(None).cast("string"))).where("kept").count() == 0


def test_every_declared_language_is_told(spark):
    rng = random.Random(16)
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [f"{a}{b}" for a in letters for b in letters[:5]]
    own = {x: ["".join(rng.choices(letters, k=3)) for _ in range(12)] for x in names}
    rows = [(x, " ".join("".join(rng.choices(own[x], k=2)) for _ in range(40)), x) for x in names for _ in range(4 if x < "n" else 8)]
    texts = spark.createDataFrame(rows, "key string, text string, declared string").withColumn("host", F.lit("x.org"))
    got = language.identify(texts).collect()
    assert len(got) == len(rows) and all(r["kept"] and r["lang"] == r["key"] for r in got)


def test_pages_and_document_stage(spark, make_docs):
    html = '<!DOCTYPE html><HTML class="a" lang="de-AT"><script>var a="<p>";</script><p>Hallo <b>du</b></p></html>'
    pages = spark.createDataFrame([(1, "https://WWW.Example.at:80/x?y", html), (2, None, None), (3, "no address", "<p")], "page_id long, url string, html string")
    got = {r["key"]: r for r in language.page_texts(pages).collect()}
    assert (got[1]["text"].split(), got[1]["declared"], got[1]["host"]) == (["Hallo", "du"], "de", "www.example.at")
    rng = random.Random(11)
    docs = make_docs([(i, prose(rng, "en", 20), "en", "a") for i in range(20)] + [(50, None, "en", "a"), (51, "123 456", "en", None)])
    kept = language.identified_documents(docs.withColumnRenamed("n_chars", "rejected_id"))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(20)) and "rejected_id" in kept.columns


# The credentials below are made up for the tests.
PLAIN = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|passwd|[Ss]ecret|SECRET|token|TOKEN|api_?key|API_?KEY)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def test_base_secrets_match_plain_patterns(make_docs):
    rng = random.Random(12)
    parts = ["password", "Secret", "token", "api_key", "APIKEY", "=", ":", " ", '"', "'", "abc", "abcdef", "AKIA", "AKIA" + "Q7" * 8, "deadbeef", "0123456789abcdef", "é", "\n", "Z", "-", "ſecret"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 40)))) for i in range(800)]
    rows += [(1000, None), (1001, ""), (1002, "f" * 100_000), (1003, "token=" * 20_000)]
    got = {r["doc_id"]: r for r in span_digest(secrets.secret_spans(make_docs(rows)), secrets.KINDS).collect()}
    for i, text in rows:
        found = [(m.start(), list(PLAIN).index(k), f"{k}:{m.start()}:{m.end()}", k) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, text or "") if ok(m)]
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(x[2] for x in sorted(found)).encode()).hexdigest(), text
        assert [got[i][f"n_{k}"] for k in PLAIN] == [sum(x[3] == k for x in found) for k in PLAIN]


def test_weak_parts_need_a_partner():
    secret, address = "Zx81kQpL0vR7tYw2mN5bHc", "https://db.example.com/login"
    kinds = lambda text: [s[0] for s in secrets.text_secrets(text)]
    assert kinds(f"see {address} for it") == kinds(f"the code {secret} is") == []
    assert kinds(f"{address} user: bob {secret}") == ["endpoint", "identifier", "secret"]
    assert kinds(f"{address}\n\n{secret}") == []
    assert kinds(address + " " * 400 + secret) == []
    assert kinds(f"user=bob password=hunter22") == ["identifier", "assign"]
