"""Secret scanning: a high-recall regex finds candidates, and a random forest drops false positives.

Features include candidate length, character class transitions, dictionary coverage, and tokens from
the document path and surrounding context. The model is trained on manually labelled findings. All
steps use built-in expressions and Spark ML, so no Python code runs on the executors.
"""

from dataclasses import dataclass
from itertools import permutations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    desc,
    explode,
    expr,
    greatest,
    inline,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    split,
    struct,
    transform,
    xxhash64,
)

from airshed.llm.corpus import stored, sanitise_text
from airshed.operators.frames import column_named, with_columns_no_pushdown
from airshed.operators.sampling import exact_sample
from airshed.workspace import checkpoint_with_metrics, new_folder

# A candidate is the value of an assignment, or a long token with both a digit and a letter.
_CANDIDATE_PATTERN = (
    r"(?<![\w+/-])(?:"
    r"(?<=[=:] ?[\"']?)(?!//)[\w+/!#$%&*?@^~-]{8,}+"
    r"|(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]{16,}+"
    r")(?:\.[\w+/-]{8,}+)*+(?:={1,2}(?![\w\"'=]))?"
)
_PREFILTER_PATTERN = r"[0-9=:]"
_CONTEXT_CHARACTERS = 32

# Keywords that indicate a credential, and those that indicate a benign identifier or placeholder.
_KEYWORD_PATTERNS = {
    "secret": "passw|pwd|secret|token|key|credential|auth|bearer",
    "harmless": "commit|checksum|digest|sha[0-9]|md5|uuid|version|example|sample|dummy|fixture",
}
_CHARACTER_CLASSES = {
    "lower": "a-z",
    "upper": "A-Z",
    "digit": "0-9",
    "sign": "^a-zA-Z0-9",
}
_NGRAM_LENGTH = 4
_WORD_BUCKETS = {"before": 64, "after": 16, "path": 32}
_FINDING_TEXT_COLUMNS = ("value", *_WORD_BUCKETS)


@dataclass(frozen=True)
class SecretModel:
    """A fitted forest and its training dictionary. Falls back to ``prior`` if there is no forest."""

    forest: PipelineModel | None
    dictionary: list[str]
    prior: float


def find_candidates(docs: DataFrame, path_column: str = "path") -> DataFrame:
    """Return each candidate's ``doc_id``, ``path``, ``start``, ``end``, ``value`` and context.

    Offsets are in code points, and ``end`` is exclusive. Null or empty text has no candidates, long
    text is scanned in full, and a null path becomes an empty string. Rows are deduplicated on id,
    path and text, including rows with a null id. Other columns are ignored, and empty input yields
    an empty result.
    """
    path = coalesce(column_named(path_column).cast("string"), lit(""))
    texts = docs.select("doc_id", path.alias("path"), sanitise_text().alias("text"))
    matched = with_columns_no_pushdown(
        texts.filter(F.col("text").rlike(_PREFILTER_PATTERN)),
        values=regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0),
    ).filter(F.size("values") > 0)
    matched = with_columns_no_pushdown(
        matched, gaps=split("text", _CANDIDATE_PATTERN), hash=xxhash64("text")
    )

    def add_context(value: Column, index: Column) -> Column:
        preceding_text = F.col("gaps")[index]
        context_length = lit(_CONTEXT_CHARACTERS)
        return struct(
            index.alias("number"),
            (F.length(preceding_text) + F.length(value)).alias("advance"),
            value.alias("value"),
            right(preceding_text, context_length).alias("before"),
            left(F.col("gaps")[index + 1], context_length).alias("after"),
        )

    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "path", "hash").orderBy("number")
    )
    return (
        matched.select(
            "doc_id", "path", "hash", inline(transform("values", add_context))
        )
        .distinct()
        .withColumns({"start": end - F.length("value"), "end": end})
        .select("doc_id", "path", "start", "end", "value", "before", "after")
    )


def find_common_words(docs: DataFrame, top_n: int = 5000) -> list[str]:
    """Return the ``top_n`` most frequent lowercase words as a dictionary of the corpus languages."""
    pattern = rf"(?<![A-Za-z0-9])[a-z]{{{_NGRAM_LENGTH},20}}+(?![A-Za-z0-9])"
    words = docs.select(
        explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    )
    top_words = (
        words.groupBy("word").count().orderBy(desc("count"), "word").limit(top_n)
    )
    return [row.word for row in top_words.collect()]


def fit_secret_model(
    findings: DataFrame,
    dictionary: list[str],
    max_examples: int = 20_000,
    trees: int = 40,
    depth: int = 10,
) -> SecretModel:
    """Fit a random forest on candidates labelled with a boolean ``is_secret`` column.

    Training uses a hash-based sample of at most ``max_examples`` findings, deduplicated first so
    that repeats cannot dominate it. Unlabelled findings are dropped, and null text is treated as
    empty. If only one class is present, the model always predicts it. With no findings at all,
    every candidate is classified as a secret.
    """
    train_df = _sample_training_examples(findings, max_examples)
    features = _build_feature_columns(dictionary)
    train_df, metrics = checkpoint_with_metrics(
        train_df.withColumns(features | _build_token_columns()), share=avg("label")
    )
    prior = 1.0 if metrics["share"] is None else metrics["share"]
    if prior in (0.0, 1.0):
        return SecretModel(None, dictionary, prior)

    hashers = [
        HashingTF(
            inputCol=f"{col}_words",
            outputCol=f"{col}_bag",
            numFeatures=size,
            binary=True,
        )
        for col, size in _WORD_BUCKETS.items()
    ]
    input_columns = [*features, *(hasher.getOutputCol() for hasher in hashers)]
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=1
    )
    stages = [
        *hashers,
        VectorAssembler(inputCols=input_columns, outputCol="features"),
        forest,
    ]
    # A newly fitted model references the SparkSession through its training summary, which can
    # break serialization to the executors. Saving and reloading the model drops the summary.
    model_dir = new_folder(findings.sparkSession, "secret-forest")
    Pipeline(stages=stages).fit(train_df).save(model_dir)
    return SecretModel(PipelineModel.load(model_dir), dictionary, prior)


def classify_candidates(
    candidates: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``secret_probability``, and an ``is_secret`` flag for values at or above ``threshold``."""
    if model.forest:
        features_df = candidates.withColumns(
            _build_feature_columns(model.dictionary) | _build_token_columns()
        )
        scored_df = model.forest.transform(features_df)
        prob = vector_to_array(F.col("probability"))[1]
    else:
        scored_df, prob = candidates, lit(model.prior)
    return scored_df.select(
        *candidates.columns, prob.alias("secret_probability")
    ).withColumn("is_secret", F.col("secret_probability") >= threshold)


def scan_secrets(
    docs: DataFrame, model: SecretModel, path_column: str = "path"
) -> DataFrame:
    """Return the candidates classified as secrets, exposing only a ``preview`` of each value."""
    classified_df = classify_candidates(find_candidates(docs, path_column), model)
    preview = left("value", lit(4)).alias("preview")
    return classified_df.filter("is_secret").select(
        "doc_id", "path", "start", "end", preview, "secret_probability"
    )


def _sample_training_examples(findings: DataFrame, limit: int) -> DataFrame:
    distinct_df = (
        findings.select(
            *_FINDING_TEXT_COLUMNS, F.col("is_secret").cast("double").alias("label")
        )
        .filter(F.col("label").isNotNull())
        .fillna("")
        .distinct()
        .withColumn("finding", xxhash64(*_FINDING_TEXT_COLUMNS, "label"))
    )
    sample_df = exact_sample(stored(distinct_df, "findings"), "finding", limit, seed=1)
    # Bootstrap sampling depends on partitioning and row order, so fix both for reproducibility.
    return sample_df.repartition(1).sortWithinPartitions("finding").drop("finding")


def _build_feature_columns(dictionary: list[str]) -> dict[str, Column]:
    length = F.length("value")

    def match_rate(pattern: str) -> Column:
        return regexp_count("value", lit(pattern)) / greatest(length, lit(1))

    transitions = {
        f"{name}_to_{next_name}": match_rate(f"[{chars}](?=[{next_chars}])")
        for (name, chars), (next_name, next_chars) in permutations(
            _CHARACTER_CLASSES.items(), 2
        )
    }
    keyword_flags = {
        f"{category}_cue_in_{col}": F.col(col).rlike(f"(?i){keywords}").cast("int")
        for category, keywords in _KEYWORD_PATTERNS.items()
        for col in _FINDING_TEXT_COLUMNS
    }
    return {
        "length": length,
        **{
            f"{name}_share": match_rate(f"[{chars}]")
            for name, chars in _CHARACTER_CLASSES.items()
        },
        **transitions,
        "repeat_share": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": _dictionary_coverage(dictionary),
        **keyword_flags,
    }


def _dictionary_coverage(dictionary: list[str]) -> Column:
    """Return the fraction of a value's character 4-grams that appear in a dictionary word."""
    words = [word.lower() for word in dictionary if word.isascii() and word.isalpha()]
    ngrams = {word[i : i + _NGRAM_LENGTH] for word in words for i in range(len(word))}
    in_list = "', '".join(
        sorted(ngram for ngram in ngrams if len(ngram) == _NGRAM_LENGTH)
    )
    value_ngrams_sql = (
        f"regexp_extract_all(lower(value), '(?=([a-z]{{{_NGRAM_LENGTH}}}))', 1)"
    )
    match_count = expr(
        f"size(filter({value_ngrams_sql}, gram -> gram IN ('{in_list}')))"
    )
    return match_count / greatest(F.length("value") - _NGRAM_LENGTH + 1, lit(1))


def _build_token_columns() -> dict[str, Column]:
    return {
        f"{col}_words": regexp_extract_all(lower(col), lit(r"\p{L}+"), 0)
        for col in _WORD_BUCKETS
    }
