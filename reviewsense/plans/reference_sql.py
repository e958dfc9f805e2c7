"""Reference SQL for queries whose result SQL can state exactly.

Each constant is a standalone DuckDB query over views named after the input
tables (``reviews``, ``review_updates``, ``lexicon``, ``labelled_texts``).
The tests run them next to the Spark queries and compare the rows.
"""

# Shared building blocks -------------------------------------------------------

# Lexicon lines with their trimmed lower-case key and parsed polarity.
_LEXICON_ENTRIES = r"""
lex_entries AS (
    SELECT line_no, word, polarity,
           lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS key,
           coalesce(regexp_full_match(regexp_replace(polarity, '^\s+|\s+$', '', 'g'),
                                      '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+|NaN)'), false) AS numeric,
           TRY_CAST(regexp_replace(polarity, '^\s+|\s+$', '', 'g') AS DOUBLE) AS value
    FROM lexicon
)"""

_WORD_CLASSES = _LEXICON_ENTRIES + r""",
lex_winners AS (
    SELECT key AS word, arg_max(value, line_no) AS value, max(line_no) AS line_no
    FROM lex_entries WHERE word IS NOT NULL AND numeric GROUP BY key
),
word_classes AS (
    SELECT word,
           CASE WHEN isnan(value) THEN 2.0 WHEN value > 0.1 THEN 1.0
                WHEN value < -0.1 THEN 0.0 ELSE 2.0 END AS word_class,
           line_no
    FROM lex_winners
)"""

# Letters-only tokens of a text column (Java's \s includes the vertical tab).
_TOKENS = r"""list_filter(string_split_regex(regexp_replace(lower(coalesce({col}, '')),
       '[^a-z \t\n\r\f\x0B]', '', 'g'), '[ \t\n\r\f\x0B]+'), lambda t: t <> '')"""

_STAR_LABEL = """CASE WHEN {s} IS NULL OR isnan({s}) THEN NULL WHEN {s} >= 4 THEN 1.0
     WHEN {s} <= 2 THEN 0.0 WHEN {s} = 3 THEN 2.0 END"""

_PARSE_DATE = r"""CASE WHEN length({d}) = 19 AND regexp_full_match({d},
     '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
     THEN try_strptime({d}, '%Y-%m-%d %H:%M:%S') END"""

_STORED_STARS = "CASE WHEN NOT isnan({s}) THEN CAST(trunc({s}) AS BIGINT) END"

# Lexicon counts per distinct text of a relation (null text counts nothing).
def _text_counts(name: str, source: str) -> str:
    return (
        name
        + r""" AS (
    SELECT t.text,
           count_if(w.word_class = 1.0) AS positive_word_counts,
           count_if(w.word_class = 0.0) AS negative_word_counts,
           count_if(w.word_class = 2.0) AS neutral_word_counts
    FROM (SELECT text, unnest("""
        + _TOKENS.format(col="text")
        + r""") AS token FROM (SELECT DISTINCT text FROM """
        + source
        + r""" WHERE text IS NOT NULL)) t
    JOIN word_classes w ON t.token = w.word
    GROUP BY t.text
)"""
    )


_COUNTS = (
    _text_counts("review_text_counts", "reviews")
    + r""",
review_counts AS (
    SELECT d.review_id,
           coalesce(c.positive_word_counts, 0) AS positive_word_counts,
           coalesce(c.negative_word_counts, 0) AS negative_word_counts,
           coalesce(c.neutral_word_counts, 0) AS neutral_word_counts
    FROM (SELECT DISTINCT review_id, text FROM reviews) d
    LEFT JOIN review_text_counts c ON d.text = c.text
)"""
)


def _prepared(source: str, extra: str = "") -> str:
    """Labelled rows of ``source`` with parsed key, in review-table shape."""
    return (
        "SELECT DISTINCT r.review_id, r.text AS body, "
        + _STAR_LABEL.format(s="r.stars")
        + " AS label, r.user_id, "
        + _STORED_STARS.format(s="r.stars")
        + " AS stars, "
        + _PARSE_DATE.format(d="r.date")
        + " AS date, r.business_id"
        + extra
        + " FROM "
        + source
        + " r WHERE "
        + _STAR_LABEL.format(s="r.stars")
        + " IS NOT NULL AND "
        + _PARSE_DATE.format(d="r.date")
        + " IS NOT NULL"
    )


_TABLE_COLUMNS = (
    "review_id, body, label, user_id, stars, date, business_id, "
    "neutral_word_counts, positive_word_counts, negative_word_counts"
)

_REVIEW_TABLE = (
    _WORD_CLASSES
    + ","
    + _text_counts("review_text_counts", "reviews")
    + r""",
review_table AS (
    SELECT p.*, coalesce(c.neutral_word_counts, 0) AS neutral_word_counts,
           coalesce(c.positive_word_counts, 0) AS positive_word_counts,
           coalesce(c.negative_word_counts, 0) AS negative_word_counts
    FROM ("""
    + _prepared("reviews")
    + r""") p LEFT JOIN review_text_counts c ON p.body = c.text
)"""
)

# The table after merging the update delivery.
_MERGED_TABLE = (
    _REVIEW_TABLE
    + ","
    + _text_counts("update_text_counts", "review_updates")
    + r""",
latest_updates AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id, date, business_id
                                     ORDER BY received_at DESC) AS rn
        FROM ("""
    + _prepared("review_updates", ", r.received_at")
    + r"""))
    WHERE rn = 1
),
update_rows AS (
    SELECT u.* EXCLUDE (received_at), coalesce(c.neutral_word_counts, 0) AS neutral_word_counts,
           coalesce(c.positive_word_counts, 0) AS positive_word_counts,
           coalesce(c.negative_word_counts, 0) AS negative_word_counts
    FROM latest_updates u LEFT JOIN update_text_counts c ON u.body = c.text
),
merged_table AS (
    SELECT """
    + _TABLE_COLUMNS
    + r""" FROM review_table t
    WHERE NOT EXISTS (SELECT 1 FROM update_rows u WHERE u.review_id = t.review_id
                      AND u.date = t.date AND u.business_id = t.business_id)
    UNION ALL
    SELECT """
    + _TABLE_COLUMNS
    + r""" FROM update_rows
)"""
)

# Keyed split side and fold of each table row.
_UNIT = "(('0x' || substr(md5('{salt}' || {key}), 1, 8))::BIGINT / 4294967296.0)"

# Queries ----------------------------------------------------------------------

LEXICON_CLASSES_SQL = "WITH " + _WORD_CLASSES + " SELECT word, word_class, line_no FROM word_classes"

LEXICON_REJECTS_SQL = (
    "WITH "
    + _LEXICON_ENTRIES
    + r""",
winners AS (SELECT key, max(line_no) AS winning_line FROM lex_entries
            WHERE word IS NOT NULL AND numeric GROUP BY key),
reasons AS (
    SELECT e.line_no, e.word, e.polarity,
           CASE WHEN e.word IS NULL THEN 'null_word' WHEN NOT e.numeric THEN 'bad_polarity'
                WHEN e.line_no < w.winning_line THEN 'superseded' END AS reason
    FROM lex_entries e LEFT JOIN winners w ON e.key = w.key
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""
)

LEXICON_TOKENS_SQL = (
    "SELECT review_id, CAST(pos AS INTEGER) AS pos, token FROM ("
    " SELECT review_id, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS pos FROM ("
    "  SELECT review_id, " + _TOKENS.format(col="text") + " AS toks"
    "  FROM (SELECT DISTINCT review_id, text FROM reviews)))"
)

LEXICON_HITS_SQL = (
    "WITH "
    + _WORD_CLASSES
    + r"""
SELECT r.review_id, w.word_class, count(*) AS n
FROM (SELECT review_id, unnest("""
    + _TOKENS.format(col="text")
    + r""") AS token FROM (SELECT DISTINCT review_id, text FROM reviews)) r
JOIN word_classes w ON r.token = w.word
GROUP BY ALL"""
)

LEXICON_COUNTS_SQL = (
    "WITH "
    + _WORD_CLASSES
    + ","
    + _COUNTS
    + " SELECT review_id, positive_word_counts, negative_word_counts, neutral_word_counts FROM review_counts"
)

CLASS_LEXICON_PROFILE_SQL = (
    "WITH "
    + _WORD_CLASSES
    + ","
    + _COUNTS
    + """,
labelled AS (SELECT DISTINCT review_id, """
    + _STAR_LABEL.format(s="stars")
    + """ AS label FROM reviews)
SELECT l.label, count(*) AS reviews, sum(c.positive_word_counts) AS positive_words,
       sum(c.negative_word_counts) AS negative_words, sum(c.neutral_word_counts) AS neutral_words
FROM labelled l JOIN review_counts c USING (review_id)
WHERE l.label IS NOT NULL GROUP BY l.label"""
)

LEXICON_WORD_FREQUENCY_SQL = (
    "WITH "
    + _WORD_CLASSES
    + """,
labelled AS (SELECT DISTINCT review_id, text, """
    + _STAR_LABEL.format(s="stars")
    + """ AS label FROM reviews),
hits AS (
    SELECT t.label, w.word, w.word_class, count(*) AS n
    FROM (SELECT label, unnest("""
    + _TOKENS.format(col="text")
    + """) AS token FROM labelled WHERE label IS NOT NULL) t
    JOIN word_classes w ON t.token = w.word
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, word) AS INTEGER) AS rank
    FROM hits
)
SELECT label, word, word_class, n, rank FROM ranked WHERE rank <= 20"""
)

LABEL_FROM_STARS_SQL = (
    "SELECT DISTINCT review_id, stars, "
    + _STAR_LABEL.format(s="stars")
    + " AS label, "
    + _STORED_STARS.format(s="stars")
    + " AS stored_stars FROM reviews WHERE "
    + _STAR_LABEL.format(s="stars")
    + " IS NOT NULL"
)

LABEL_FROM_NAME_SQL = """
SELECT text_id, body,
       CASE label_str WHEN 'positive' THEN 1.0 WHEN 'negative' THEN 0.0 WHEN 'neutral' THEN 2.0 END AS label
FROM labelled_texts WHERE label_str IN ('positive', 'negative', 'neutral')"""

PARSE_REVIEW_DATE_SQL = (
    "SELECT DISTINCT review_id, date AS date_raw, " + _PARSE_DATE.format(d="date") + " AS date FROM reviews"
)

REVIEW_REJECTS_SQL = (
    "SELECT * FROM (SELECT DISTINCT review_id, stars, date, CASE WHEN "
    + _STAR_LABEL.format(s="stars")
    + " IS NULL THEN 'no_label' WHEN "
    + _PARSE_DATE.format(d="date")
    + " IS NULL THEN 'bad_date' END AS reason FROM reviews) WHERE reason IS NOT NULL"
)

LATEST_REVIEW_VERSIONS_SQL = """
SELECT DISTINCT u.* FROM review_updates u
JOIN (SELECT review_id, date, business_id, max(received_at) AS received_at
      FROM review_updates GROUP BY review_id, date, business_id) m
  ON u.review_id = m.review_id AND u.business_id = m.business_id
 AND u.date IS NOT DISTINCT FROM m.date AND u.received_at = m.received_at"""

DUPLICATE_TEXTS_SQL = """
SELECT list_sort(list(review_id))[1] AS first_review_id, count(*) AS copies,
       list_sort(list(review_id)) AS review_ids
FROM (SELECT DISTINCT review_id, text FROM reviews WHERE text IS NOT NULL)
GROUP BY text HAVING count(*) >= 2"""

REVIEW_TABLE_SQL = "WITH " + _REVIEW_TABLE + " SELECT * FROM review_table"

CORPUS_STATISTICS_SQL = "WITH " + _REVIEW_TABLE + " SELECT label, count(*) AS n FROM review_table GROUP BY label"

LEXICON_RULE_BASELINE_SQL = (
    "WITH "
    + _REVIEW_TABLE
    + """ SELECT review_id, date, business_id, label,
       CASE WHEN positive_word_counts > negative_word_counts THEN 1.0
            WHEN negative_word_counts > positive_word_counts THEN 0.0 ELSE 2.0 END AS prediction
FROM review_table"""
)

BUSINESS_SENTIMENT_PROFILE_SQL = (
    "WITH "
    + _REVIEW_TABLE
    + """ SELECT business_id, count(*) AS reviews, count_if(label = 0.0) AS negative,
       count_if(label = 1.0) AS positive, count_if(label = 2.0) AS neutral,
       avg(stars) AS mean_stars, sum(positive_word_counts) AS positive_words,
       sum(negative_word_counts) AS negative_words, sum(neutral_word_counts) AS neutral_words
FROM review_table GROUP BY business_id"""
)

INGEST_REVIEWS_SQL = "WITH " + _REVIEW_TABLE + " SELECT " + _TABLE_COLUMNS + " FROM review_table"
STORE_ROUNDTRIP_SQL = INGEST_REVIEWS_SQL
RERUN_INGEST_IDEMPOTENT_SQL = INGEST_REVIEWS_SQL

UPSERT_REVIEW_UPDATES_SQL = "WITH " + _MERGED_TABLE + " SELECT * FROM merged_table"

SCAN_REVIEWS_JSON_SQL = "SELECT review_id, user_id, business_id, stars, text, date FROM reviews"

SCAN_LEXICON_TSV_SQL = """
SELECT line_no, nullif(word, '') AS word, nullif(polarity, '') AS polarity,
       nullif(std_dev, '') AS std_dev, nullif(scores_raw, '') AS scores_raw
FROM lexicon"""

_BALANCE = r""",
counts AS (SELECT label, count(*) AS n FROM review_table GROUP BY label),
plan AS (
    SELECT label, n, CAST(floor(0.8 * (SELECT max(n) FROM counts)) AS BIGINT) AS target FROM counts
),
fractions AS (
    SELECT label, n, target, CASE WHEN n < target THEN target / n ELSE 1.0 END AS fraction FROM plan
)"""

BALANCE_PLAN_SQL = "WITH " + _REVIEW_TABLE + _BALANCE + " SELECT * FROM fractions"

CLASS_WEIGHTS_SQL = (
    "WITH "
    + _REVIEW_TABLE
    + """, counts AS (SELECT label, count(*) AS n FROM review_table GROUP BY label)
SELECT label, n, (SELECT sum(n) FROM counts) / (n + 0.000001) AS weight FROM counts"""
)

OVERSAMPLE_KEYED_SQL = (
    "WITH "
    + _REVIEW_TABLE
    + _BALANCE
    + """,
copies AS (
    SELECT t.review_id, t.date, t.business_id, t.label,
           CAST(floor(f.fraction) + CASE WHEN """
    + _UNIT.format(salt="copy:", key="t.review_id")
    + """ < f.fraction - floor(f.fraction) THEN 1 ELSE 0 END AS INTEGER) AS copies
    FROM review_table t JOIN fractions f USING (label)
)
SELECT review_id, date, business_id, CAST(unnest(range(1, copies + 1)) AS INTEGER) AS copy, label
FROM copies"""
)

SPLIT_KEYED_SQL = (
    "WITH "
    + _REVIEW_TABLE
    + " SELECT review_id, date, business_id, "
    + _UNIT.format(salt="12345:", key="review_id")
    + " >= 0.8 AS is_test FROM review_table"
)

CV_FOLDS_SQL = (
    "WITH "
    + _REVIEW_TABLE
    + " SELECT review_id, date, business_id, CAST(floor(3 * "
    + _UNIT.format(salt="fold:", key="review_id")
    + ") AS INTEGER) AS fold FROM review_table WHERE "
    + _UNIT.format(salt="12345:", key="review_id")
    + " < 0.8"
)

LEAKAGE_CHECK_SQL = (
    "WITH "
    + _REVIEW_TABLE
    + ", sided AS (SELECT *, "
    + _UNIT.format(salt="12345:", key="review_id")
    + """ >= 0.8 AS is_test FROM review_table)
SELECT count(*) AS test_rows,
       count_if(EXISTS (SELECT 1 FROM sided s WHERE NOT s.is_test AND s.body = t.body)) AS text_in_train,
       count_if(EXISTS (SELECT 1 FROM sided s WHERE NOT s.is_test AND s.review_id = t.review_id)) AS id_in_train
FROM sided t WHERE t.is_test"""
)

_RULE = (
    _REVIEW_TABLE
    + """,
rule AS (
    SELECT label, CASE WHEN positive_word_counts > negative_word_counts THEN 1.0
                       WHEN negative_word_counts > positive_word_counts THEN 0.0 ELSE 2.0 END AS prediction
    FROM review_table
),
pairs AS (SELECT label, prediction, count(*) AS n FROM rule GROUP BY ALL),
per_class AS (
    SELECT l.label, l.support, l.tp, coalesce(p.predicted, 0) AS predicted
    FROM (SELECT label, sum(n) AS support, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
          FROM pairs GROUP BY label) l
    LEFT JOIN (SELECT prediction, sum(n) AS predicted FROM pairs GROUP BY prediction) p
      ON l.label = p.prediction
),
scored AS (
    SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS prec, tp / support AS rec
    FROM per_class
),
metrics AS (
    SELECT sum(support) AS rows, sum(tp) / sum(support) AS accuracy,
           sum(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END * support)
             / sum(support) AS f1
    FROM scored
)"""
)

EVAL_METRICS_SQL = "WITH " + _RULE + " SELECT CAST(rows AS BIGINT) AS rows, accuracy, f1 FROM metrics"

PUBLISH_GATE_SQL = "WITH " + _RULE + " SELECT accuracy, accuracy > 0.9 AS passes FROM metrics"

CONFUSION_MATRIX_SQL = (
    "WITH "
    + _RULE
    + """,
grid AS (SELECT a.c AS label, b.c AS prediction
         FROM (VALUES (0.0), (1.0), (2.0)) a(c), (VALUES (0.0), (1.0), (2.0)) b(c))
SELECT g.label, g.prediction, coalesce(p.n, 0) AS n
FROM grid g LEFT JOIN pairs p ON g.label = p.label AND g.prediction = p.prediction"""
)

LEXICON_COVERAGE_SQL = (
    "WITH "
    + _WORD_CLASSES
    + ","
    + _COUNTS
    + """,
labelled AS (SELECT DISTINCT review_id, text, """
    + _STAR_LABEL.format(s="stars")
    + """ AS label FROM reviews),
per_review AS (
    SELECT l.label, len("""
    + _TOKENS.format(col="l.text")
    + """) AS tokens,
           c.positive_word_counts + c.negative_word_counts + c.neutral_word_counts AS hits
    FROM labelled l JOIN review_counts c USING (review_id) WHERE l.label IS NOT NULL
)
SELECT label, count(*) AS reviews, count_if(hits > 0) AS reviews_with_hit,
       CAST(sum(tokens) AS BIGINT) AS tokens, CAST(sum(hits) AS BIGINT) AS hit_tokens,
       CASE WHEN sum(tokens) > 0 THEN sum(hits) / sum(tokens) END AS hit_share
FROM per_review GROUP BY label"""
)

# Model tokens: lower-case, split at each white-space character, inner empty
# tokens kept, trailing ones dropped; empty text gives [''], blank text [].
_MODEL_TOKENS = r"""CASE WHEN coalesce({col}, '') = '' THEN ['']
     WHEN regexp_full_match({col}, '[ \t\n\r\f\x0B]+') THEN []
     ELSE string_split_regex(regexp_replace(lower({col}), '[ \t\n\r\f\x0B]+$', ''), '[ \t\n\r\f\x0B]') END"""

TEXT_TOKENS_SQL = (
    "WITH "
    + _REVIEW_TABLE
    + " SELECT review_id, date, business_id, "
    + _MODEL_TOKENS.format(col="body")
    + " AS tokens FROM review_table"
)

# Spark ML's default English stop-word list (StopWordsRemover, 181 words),
# in its own order. Matching ignores case.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom "
    "this that these those am is are was were be been being have has had having do does did "
    "doing a an the and but if or because as until while of at by for with about against "
    "between into through during before after above below to from up down in out on off over "
    "under again further then once here there when where why how all any both each few more "
    "most other some such no nor not only own same so than too very s t can will just don "
    "should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm "
    "you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't weren't "
    "haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't "
    "couldn't cannot could here's how's let's ought that's there's what's when's where's who's "
    "why's would"
).split()

_STOP_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)

_NGRAMS = (
    _REVIEW_TABLE
    + """,
model_text AS (
    SELECT review_id, date, business_id,
           list_filter("""
    + _MODEL_TOKENS.format(col="body")
    + ", lambda t: lower(t) NOT IN ("
    + _STOP_LIST
    + """)) AS ngrams
    FROM review_table
)"""
)

TEXT_STOP_WORDS_SQL = "WITH " + _NGRAMS + " SELECT review_id, date, business_id, ngrams AS filtered FROM model_text"
TEXT_NGRAMS_SQL = "WITH " + _NGRAMS + " SELECT review_id, date, business_id, ngrams FROM model_text"

_VOCABULARY = (
    _NGRAMS
    + """,
numbered AS (SELECT row_number() OVER () AS rid, * FROM model_text),
occurrences AS (SELECT rid, unnest(ngrams) AS term FROM numbered),
term_stats AS (SELECT term, count(*) AS total, count(DISTINCT rid) AS docs FROM occurrences GROUP BY term),
kept_terms AS (SELECT * FROM term_stats WHERE docs <= 0.9 * (SELECT count(*) FROM review_table)),
vocab AS (
    SELECT * FROM (
        SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term) - 1 AS INTEGER) AS idx, total, docs
        FROM kept_terms)
    WHERE idx < 20000
),
row_terms AS (
    SELECT n.review_id, n.date, n.business_id, o.term, count(*) AS count
    FROM numbered n JOIN occurrences o USING (rid) GROUP BY ALL
),
idf AS (SELECT term, idx, docs, ln(((SELECT count(*) FROM review_table) + 1) / (docs + 1)) AS idf FROM vocab),
weights AS (
    SELECT r.review_id, r.date, r.business_id, r.term, i.idx, r.count, r.count * i.idf AS value
    FROM row_terms r JOIN idf i USING (term)
)"""
)

VOCABULARY_SQL = "WITH " + _VOCABULARY + " SELECT term, idx, total, docs FROM vocab"
TERM_COUNTS_SQL = "WITH " + _VOCABULARY + " SELECT review_id, date, business_id, term, idx, count FROM weights"
IDF_WEIGHTS_SQL = "WITH " + _VOCABULARY + " SELECT term, idx, docs, idf FROM idf"
TFIDF_SQL = "WITH " + _VOCABULARY + " SELECT review_id, date, business_id, term, idx, value FROM weights"
ASSEMBLED_FEATURES_SQL = (
    "WITH "
    + _VOCABULARY
    + """,
v AS (SELECT CAST(count(*) AS INTEGER) AS v FROM vocab),
positions AS (
    SELECT review_id, date, business_id, idx AS position, value FROM weights
    UNION ALL SELECT review_id, date, business_id, (SELECT v FROM v), CAST(neutral_word_counts AS DOUBLE) FROM review_table
    UNION ALL SELECT review_id, date, business_id, (SELECT v FROM v) + 1, CAST(positive_word_counts AS DOUBLE) FROM review_table
    UNION ALL SELECT review_id, date, business_id, (SELECT v FROM v) + 2, CAST(negative_word_counts AS DOUBLE) FROM review_table
)
SELECT * FROM positions WHERE value <> 0"""
)


def _features_over(rows: str) -> str:
    """Text features (vocabulary, IDF, TF-IDF) fitted on the relation ``rows``."""
    return _VOCABULARY.replace("FROM review_table", f"FROM {rows}")


_TRAIN_SIDE = (
    _REVIEW_TABLE
    + ",\ntrain_table AS (SELECT * FROM review_table WHERE "
    + _UNIT.format(salt="12345:", key="review_id")
    + " < 0.8)"
)

TRAIN_NAIVE_BAYES_SQL = (
    "WITH "
    + _features_over("train_table").replace(_REVIEW_TABLE, _TRAIN_SIDE, 1)
    + """,
v AS (SELECT count(*) AS v FROM vocab),
positions AS (
    SELECT review_id, date, business_id, idx AS position, value FROM weights
    UNION ALL SELECT review_id, date, business_id, (SELECT v FROM v), neutral_word_counts FROM train_table
    UNION ALL SELECT review_id, date, business_id, (SELECT v FROM v) + 1, positive_word_counts FROM train_table
    UNION ALL SELECT review_id, date, business_id, (SELECT v FROM v) + 2, negative_word_counts FROM train_table
),
classes AS (SELECT label, count(*) AS n_c FROM train_table GROUP BY label),
sums AS (
    SELECT t.label, p.position, sum(p.value) AS s
    FROM positions p JOIN train_table t USING (review_id, date, business_id) GROUP BY ALL
),
class_sums AS (SELECT label, sum(s) AS s_c FROM sums GROUP BY label),
grid AS (SELECT label, CAST(unnest(range((SELECT v FROM v) + 3)) AS INTEGER) AS position FROM classes)
SELECT g.label, g.position,
       ln((c.n_c + 1) / ((SELECT count(*) FROM train_table) + (SELECT count(*) FROM classes))) AS log_prior,
       ln((coalesce(s.s, 0) + 1) / (cs.s_c + (SELECT v FROM v) + 3)) AS log_likelihood
FROM grid g JOIN classes c USING (label) JOIN class_sums cs USING (label)
LEFT JOIN sums s ON s.label = g.label AND s.position = g.position"""
)

STREAM_INGEST_REVIEW_UPDATES_SQL = UPSERT_REVIEW_UPDATES_SQL

STREAM_CLASS_DISTRIBUTION_SQL = (
    "SELECT label, count(*) AS n FROM (SELECT DISTINCT review_id, "
    + _STAR_LABEL.format(s="stars")
    + " AS label FROM reviews) WHERE label IS NOT NULL GROUP BY label"
)

_LEARNED = (
    _WORD_CLASSES
    + r""",
labelled AS (
    SELECT review_id, label, tokens FROM (
        SELECT DISTINCT review_id, """
    + _STAR_LABEL.format(s="stars")
    + r""" AS label, list_distinct("""
    + _TOKENS.format(col="text")
    + r""") AS tokens FROM reviews
    ) WHERE label IS NOT NULL
),
used AS (
    SELECT word, count(*) AS reviews, (count_if(label = 1) - count_if(label = 0)) / count(*) AS tone
    FROM (SELECT label, unnest(tokens) AS word FROM labelled) GROUP BY word
),
learned AS (
    SELECT word, reviews, tone - (SELECT (count_if(label = 1) - count_if(label = 0)) / count(*) FROM labelled) AS polarity
    FROM used
),
learned_words AS (
    SELECT l.*, CASE WHEN polarity > 0.1 + 1e-9 THEN 1.0 WHEN polarity < -0.1 - 1e-9 THEN 0.0 ELSE 2.0 END AS learned_class,
           w.word_class AS known_class
    FROM learned l LEFT JOIN word_classes w USING (word)
)"""
)

LEARN_LEXICON_SQL = (
    "WITH " + _LEARNED + " SELECT word, reviews, polarity, learned_class AS word_class, known_class FROM learned_words"
)

RECOUNT_REVIEWS_SQL = (
    "WITH "
    + _LEARNED
    + r""",
stored AS ("""
    + _prepared("reviews")
    + r"""),
tokens AS (
    SELECT review_id, date, business_id, unnest("""
    + _TOKENS.format(col="body")
    + r""") AS word FROM stored
),
hits AS (
    SELECT review_id, date, business_id, count_if(learned_class = 2) AS neutral,
           count_if(learned_class = 1) AS positive, count_if(learned_class = 0) AS negative
    FROM tokens JOIN learned_words USING (word) GROUP BY ALL
)
SELECT s.*, coalesce(neutral, 0) AS neutral_word_counts, coalesce(positive, 0) AS positive_word_counts,
       coalesce(negative, 0) AS negative_word_counts
FROM stored s LEFT JOIN hits USING (review_id, date, business_id)
"""
)

STREAM_BUSINESS_TREND_SQL = (
    "WITH "
    + _MERGED_TABLE
    + r""",
months AS (
    SELECT business_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS reviews,
           count_if(label = 0) AS negative, count_if(label = 1) AS positive, count_if(label = 2) AS neutral
    FROM merged_table GROUP BY ALL
)
SELECT *, (positive - negative) / reviews AS net_positive,
       (positive - negative) / reviews
           - lag((positive - negative) / reviews) OVER (PARTITION BY business_id ORDER BY month) AS change
FROM months
"""
)

BUSINESS_COMPLAINTS_SQL = (
    "WITH stored AS ("
    + _prepared("reviews")
    + r"""),
sizes AS (SELECT business_id, count_if(label = 0) AS n, count_if(label <> 0) AS others FROM stored GROUP BY business_id),
used AS (
    SELECT business_id, label, unnest(list_distinct("""
    + _TOKENS.format(col="body")
    + r""")) AS word FROM stored
),
counts AS (SELECT business_id, word, count_if(label = 0) AS k, count_if(label <> 0) AS ko FROM used GROUP BY ALL),
cells AS (
    SELECT c.business_id, word, k, n, sum(k) OVER (PARTITION BY word) - k AS bk, (SELECT sum(n) FROM sizes) - n AS bn,
           CASE WHEN others > 0 THEN ko / others ELSE 0 END AS share_here
    FROM counts c JOIN sizes USING (business_id)
),
scored AS (
    SELECT business_id, word, k AS reviews, k / n AS share, CASE WHEN bn > 0 THEN bk / bn ELSE 0 END AS share_elsewhere,
           2 * (k * ln(k * (n + bn) / (n * (k + bk)))
                + CASE WHEN n > k THEN (n - k) * ln((n - k) * (n + bn) / (n * (n + bn - k - bk))) ELSE 0 END
                + CASE WHEN bk > 0 THEN bk * ln(bk * (n + bn) / (bn * (k + bk))) ELSE 0 END
                + CASE WHEN bn > bk THEN (bn - bk) * ln((bn - bk) * (n + bn) / (bn * (n + bn - k - bk))) ELSE 0 END) AS score
    FROM cells WHERE k > 0 AND k / n > share_here AND k / n > CASE WHEN bn > 0 THEN bk / bn ELSE 0 END
)
SELECT business_id, CAST(rank AS INTEGER) AS rank, word, reviews, share, share_elsewhere, score FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY round(score, 8) DESC, word) AS rank FROM scored
) WHERE rank <= 10
"""
)
