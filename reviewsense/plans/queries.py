"""Named queries over a folder of input tables.

Each function takes ``(spark, folder)`` and returns a DataFrame; together they
cover the workload end to end: ingest, lexicon features, sampling, text
features, training, evaluation and scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsense import config as C
from reviewsense.models import classifiers as M
from reviewsense.operators import features, sampling
from reviewsense.operators import lexicon as lex
from reviewsense.operators import profiles, word_vectors
from reviewsense.operators import reviews as rv
from reviewsense.plans import inputs, jobs, training
from reviewsense.session import new_work_dir, reliable, stored
from reviewsense.sources import (
    read_lexicon_tsv,
    read_reviews_json,
    write_lexicon_tsv,
    write_reviews_json,
)


#: Columns of the review table that label counts need, and those of word counts.
LABELLED = (*C.REVIEW_KEY, "label")
COUNTED = (*LABELLED, "stars", C.POSITIVE_COUNT, C.NEGATIVE_COUNT, C.NEUTRAL_COUNT)


# -- lexicon -------------------------------------------------------------------
def lexicon_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Word-to-class map built from the polarity lexicon."""
    return inputs.word_classes(spark, folder)


def lexicon_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon lines that contribute nothing to the word map, with the reason."""
    return lex.lexicon_rejects(inputs.lexicon(spark, folder))


def lexicon_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Letters-only tokens of every distinct review."""
    raw = rv.distinct_reviews(inputs.raw_reviews(spark, folder).select("review_id", "text"))
    return lex.lexicon_tokens(raw)


def lexicon_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon hits per review and word class."""
    return lex.lexicon_hits(inputs.raw_reviews(spark, folder), inputs.word_classes(spark, folder))


def lexicon_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Positive, negative and neutral lexicon word counts of every distinct review."""
    counted = lex.distinct_counts(inputs.raw_reviews(spark, folder), inputs.word_classes(spark, folder))
    return counted.select(
        "review_id", "positive_word_counts", "negative_word_counts", "neutral_word_counts"
    )


def lexicon_counts_join(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of :func:`lexicon_counts` by the join that serves very large lexicons."""
    raw = inputs.raw_reviews(spark, folder).select("review_id", "text")
    counted = lex.add_lexicon_counts(raw, inputs.word_classes(spark, folder), text_col="text", method="join")
    return counted.drop("text").distinct()


def class_lexicon_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and lexicon word totals per star-derived class."""
    return profiles.class_lexicon_profile(
        inputs.raw_reviews(spark, folder), inputs.word_classes(spark, folder)
    )


def lexicon_word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most used lexicon words per star-derived class."""
    return profiles.lexicon_word_frequency(
        inputs.raw_reviews(spark, folder), inputs.word_classes(spark, folder)
    )


# -- labels, dates and raw reviews ---------------------------------------------
def label_from_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment label and stored whole-star rating of each usable review."""
    return rv.label_from_stars(inputs.raw_reviews(spark, folder))


def label_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """Class codes of submitted texts whose expected label name is exact."""
    return rv.label_from_name(inputs.labelled_texts(spark, folder)).select(
        "text_id", "body", "label"
    )


def parse_review_date(spark: SparkSession, folder: str) -> DataFrame:
    """Strict UTC parse of each review's date text."""
    return rv.parse_dates(inputs.raw_reviews(spark, folder))


def review_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reviews that ingest does not store, with the reason."""
    return rv.review_rejects(inputs.raw_reviews(spark, folder))


def latest_review_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Newest delivered version of each review key in the update delivery."""
    return rv.latest_versions(inputs.review_updates(spark, folder))


def capped_reviews(spark: SparkSession, folder: str, n: int = 30000) -> DataFrame:
    """An unordered cap of at most ``n`` raw rows, taken before any filtering."""
    return inputs.raw_reviews(spark, folder).limit(n)


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Review texts held by more than one review id."""
    return profiles.duplicate_texts(inputs.raw_reviews(spark, folder))


# -- the stored table ------------------------------------------------------------
def lexicon_rule_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based class from lexicon counts beside each stored label."""
    return profiles.rule_prediction(inputs.review_table(spark, folder, COUNTED))


def business_sentiment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts, mean stars and lexicon totals per business."""
    return profiles.business_sentiment_profile(inputs.review_table(spark, folder, COUNTED))


def corpus_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reviews per sentiment class."""
    return inputs.review_table(spark, folder, LABELLED).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


# -- sources, sinks and the keyed table ---------------------------------------------
def scan_reviews_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export reviews as JSON lines and read them back with the fixed schema."""
    path = new_work_dir(spark, "reviews-json")
    write_reviews_json(inputs.raw_reviews(spark, folder), path)
    return read_reviews_json(spark, path)


def scan_lexicon_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the lexicon as a TSV file and read it back with line numbers."""
    path = new_work_dir(spark, "lexicon-tsv")
    write_lexicon_tsv(inputs.lexicon(spark, folder), path)
    return read_lexicon_tsv(spark, path)


def store_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the review table to a new location and read it back."""
    table = jobs.review_table(spark, new_work_dir(spark, "review-table"))
    table.create_if_absent()
    table.merge(inputs.review_table(spark, folder), tag="store")
    return table.read()


def upsert_review_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the review dump, merge the later delivery, return the merged table."""
    path = new_work_dir(spark, "review-table")
    lexicon = inputs.lexicon(spark, folder)
    jobs.ingest_reviews(spark, inputs.raw_reviews(spark, folder), lexicon, path)
    result = jobs.upsert_review_updates(spark, inputs.review_updates(spark, folder), lexicon, path)
    return result.table.read()


def copy_review_table(spark: SparkSession, folder: str) -> DataFrame:
    """The merged review table copied into an ORC store and read back from it."""
    merged = upsert_review_updates(spark, folder)
    return jobs.copy_table(merged, "orc", {"path": new_work_dir(spark, "review-copy")})


def rerun_ingest_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest stopped before its commit, then run in full twice; return the table.

    The stopped run leaves written but uncommitted data, which readers and
    later runs ignore; the full runs upsert, so repeating them changes nothing.
    """
    path = new_work_dir(spark, "review-table")
    raw, lexicon = inputs.raw_reviews(spark, folder), inputs.lexicon(spark, folder)
    table = jobs.review_table(spark, path)
    table.create_if_absent()
    table.write_version(inputs.review_table(spark, folder), tag="ingest", commit=False)
    jobs.ingest_reviews(spark, raw, lexicon, path)
    jobs.ingest_reviews(spark, raw, lexicon, path)
    return table.read()


# -- balance, weights, sampling and splits --------------------------------------------
def balance_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Oversampling target and per-class fractions of the stored reviews."""
    return sampling.balance_plan(inputs.review_table(spark, folder, LABELLED))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse-frequency class weights of the stored reviews."""
    return sampling.class_weights(inputs.review_table(spark, folder, LABELLED))


def sample_with_replacement(
    spark: SparkSession, folder: str, fraction: float = 2.5, seed: int = 12345
) -> DataFrame:
    """A Poisson sample with replacement of the stored reviews."""
    return sampling.sample_with_replacement(inputs.review_table(spark, folder), fraction, seed)


def balance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reviews with minority classes oversampled at random."""
    table = stored(inputs.review_table(spark, folder))  # read for the plan and once per class
    return sampling.balance_classes(table).select(*C.REVIEW_TABLE_COLUMNS)


def oversample_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable per-review copy numbers that balance the classes."""
    return sampling.oversample_keyed(inputs.review_table(spark, folder, LABELLED)).select(
        *C.REVIEW_KEY, "copy", "label"
    )


def split_random(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded random 80/20 split of the stored reviews."""
    return sampling.split_random(inputs.review_table(spark, folder, C.REVIEW_KEY)).select(*C.REVIEW_KEY, "is_test")


def split_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 80/20 split by a salted hash of the review id."""
    return sampling.split_keyed(inputs.review_table(spark, folder, C.REVIEW_KEY)).select(*C.REVIEW_KEY, "is_test")


def cv_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Three repeatable cross-validation folds of the training reviews."""
    train = sampling.split_keyed(inputs.review_table(spark, folder, C.REVIEW_KEY)).where(~F.col("is_test"))
    return sampling.add_folds(train).select(*C.REVIEW_KEY, "fold")


def leakage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Test reviews whose exact text or id also occurs in training."""
    return sampling.leakage(sampling.split_keyed(inputs.review_table(spark, folder)))


# -- evaluation ------------------------------------------------------------------------
def _rule_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.rule_prediction(inputs.review_table(spark, folder, COUNTED))


# -- text features ---------------------------------------------------------------------------
def _model_text(spark: SparkSession, folder: str) -> DataFrame:
    return features.text_features(inputs.review_table(spark, folder))


def text_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Model tokens of each stored review body."""
    return _model_text(spark, folder).select(*C.REVIEW_KEY, "tokens")


def text_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Model tokens without English stop words."""
    return _model_text(spark, folder).select(*C.REVIEW_KEY, "filtered")


def text_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Word n-grams (n = 1) of the filtered tokens."""
    return _model_text(spark, folder).select(*C.REVIEW_KEY, "ngrams")


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The model vocabulary of the stored reviews."""
    return features.vocabulary(_model_text(spark, folder).select("ngrams"))


def approx_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The model vocabulary, its candidates found by a bounded-error sketch."""
    return features.approx_vocabulary(_model_text(spark, folder).select("ngrams"))


def _vocab_and_text(spark: SparkSession, folder: str):
    text = _model_text(spark, folder).select(*C.REVIEW_KEY, "ngrams").persist()
    vocab = features.vocabulary(text.select("ngrams")).persist()
    return text, vocab


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each vocabulary term in each stored review."""
    text, vocab = _vocab_and_text(spark, folder)
    return features.term_counts(text, vocab, C.REVIEW_KEY)


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse document frequency of each vocabulary term."""
    text, vocab = _vocab_and_text(spark, folder)
    return features.idf_weights(text.count(), vocab)


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF value of each vocabulary term in each stored review."""
    text, vocab = _vocab_and_text(spark, folder)
    counts = features.term_counts(text, vocab, C.REVIEW_KEY)
    return features.tfidf(counts, features.idf_weights(text.count(), vocab), C.REVIEW_KEY)


def assembled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse model features of each stored review: TF-IDF then the three lexicon counts."""
    table = inputs.review_table(spark, folder).persist()
    text = features.text_features(table).select(*C.REVIEW_KEY, "ngrams").persist()
    vocab = features.vocabulary(text.select("ngrams")).persist()
    counts = features.term_counts(text, vocab, C.REVIEW_KEY)
    weights = features.tfidf(counts, features.idf_weights(text.count(), vocab), C.REVIEW_KEY)
    return features.assembled(table, weights, vocab.count(), C.REVIEW_KEY)


def word2vec_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean learned word vector of each stored review's n-grams."""
    text = _model_text(spark, folder).select(*C.REVIEW_KEY, "ngrams").persist()
    vectors = reliable(word_vectors.word_vectors(text, size=100))
    return word_vectors.mean_vectors(text, vectors, C.REVIEW_KEY, size=100)


# -- models ----------------------------------------------------------------------------------
def _prediction_columns(df: DataFrame) -> DataFrame:
    return df.select(*C.REVIEW_KEY, "label", "prediction", *M.PROBABILITY_COLUMNS)


def _train_logistic(spark: SparkSession, folder: str, weighted: bool = False):
    table = inputs.review_table(spark, folder)
    split = training.keyed_split(table)
    rows = training.training_rows(split.train, weighted=weighted)
    trained = M.fit_classifier(rows, M.LOGISTIC_REGRESSION, weight_col="classWeight" if weighted else None)
    return trained.model, split


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial logistic regression fitted on the training side, test predictions."""
    model, split = _train_logistic(spark, folder)
    return _prediction_columns(M.score(model, split.test))


def train_logistic_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted logistic regression fitted on the training side, test predictions."""
    model, split = _train_logistic(spark, folder, weighted=True)
    return _prediction_columns(M.score(model, split.test))


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest fitted on the training side, test predictions."""
    split = training.keyed_split(inputs.review_table(spark, folder))
    trained = M.fit_classifier(split.train, M.RANDOM_FOREST)
    return _prediction_columns(M.score(trained.model, split.test))


def train_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Log priors and log likelihoods of naive Bayes fitted on the training side."""
    split = training.keyed_split(inputs.review_table(spark, folder))
    trained = M.fit_classifier(split.train, M.NAIVE_BAYES)
    return training.naive_bayes_parameters(spark, trained.model)


def score_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored review scored by the fitted logistic regression, written as a table."""
    model, _ = _train_logistic(spark, folder)
    scored = _prediction_columns(M.score(model, inputs.review_table(spark, folder)))
    path = new_work_dir(spark, "scored-reviews")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def prediction_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Five test predictions with text and stars, smallest keys first."""
    model, split = _train_logistic(spark, folder)
    scored = M.score(model, split.test)
    probability = F.array(*[F.col(c) for c in M.PROBABILITY_COLUMNS])
    return (
        scored.orderBy(*C.REVIEW_KEY)
        .limit(5)
        .select("review_id", "body", "stars", "label", "prediction", probability.alias("probability"))
    )


def _evaluation_row(spark: SparkSession, result: training.Evaluation) -> DataFrame:
    schema = "model string, test_rows bigint, accuracy double, f1 double, published boolean"
    return spark.createDataFrame(
        [(result.model_name, result.test_rows, result.accuracy, result.f1, result.published)], schema
    )


def train_and_evaluate(spark: SparkSession, folder: str, model: str = M.LOGISTIC_REGRESSION) -> DataFrame:
    """Train, evaluate on held-out rows and publish when accurate enough."""
    result = training.train_and_evaluate(
        spark,
        inputs.review_table(spark, folder),
        inputs.word_classes(spark, folder),
        model_name=model,
        publish_to=new_work_dir(spark, "published-model"),
    )
    return _evaluation_row(spark, result)


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted F1 of the three classifiers on the same test rows."""
    results = training.compare_classifiers(spark, inputs.review_table(spark, folder))
    return spark.createDataFrame(
        [(r.model_name, r.test_rows, r.accuracy, r.f1) for r in results],
        "model string, test_rows bigint, accuracy double, f1 double",
    )


def publish_model(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the trained logistic regression when its test accuracy is above 0.9."""
    result = training.train_and_evaluate(
        spark,
        inputs.review_table(spark, folder),
        inputs.word_classes(spark, folder),
        publish_to=new_work_dir(spark, "published-model"),
    )
    return spark.createDataFrame(
        [(result.accuracy, result.published, result.location)],
        "accuracy double, published boolean, location string",
    )


def _trained_for_scoring(spark: SparkSession, folder: str):
    classes = inputs.word_classes(spark, folder)
    return training.train_model(inputs.review_table(spark, folder)), classes


def score_new_text(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted texts scored by the trained logistic regression."""
    model, classes = _trained_for_scoring(spark, folder)
    return training.score_texts(model, classes, inputs.labelled_texts(spark, folder))


def tune_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Tuned, refitted and evaluated class-weighted logistic regression."""
    chosen, result = training.tune_and_evaluate(
        spark,
        inputs.review_table(spark, folder),
        classes=inputs.word_classes(spark, folder),
        publish_to=new_work_dir(spark, "published-model"),
    )
    s = chosen.setting
    return spark.createDataFrame(
        [(s.reg_param, s.elastic_net, s.max_iter, chosen.mean_f1, result.test_rows, result.accuracy, result.f1)],
        "reg_param double, elastic_net double, max_iter int, cv_f1 double, test_rows bigint, "
        "accuracy double, f1 double",
    )


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of reviews and tokens the lexicon matches, per star-derived class."""
    return profiles.lexicon_coverage(inputs.raw_reviews(spark, folder), inputs.word_classes(spark, folder))
