"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the input table directory. All stages but the last
preserve their input columns, recomputing ``n_chars`` for rows whose text changed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.decontamination import find_leaks
from featureworks.llm.frames import column, stored
from featureworks.llm.jaccard_join import drop_near_duplicates
from featureworks.llm.language_id import fit_text_model, identify_languages
from featureworks.llm.packing import pack_examples
from featureworks.llm.queries import END_ID, TOKENIZER, read_corpus_table
from featureworks.llm.substring_dedup import remove_repeats
from featureworks.llm.tokenizer import tokenizer_file

# Above this fraction of contaminated words, a document is assumed to be about the benchmark and is dropped entirely.
MAX_LEAKED_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no identifiable language, including those without letters, and fill null ``lang`` values.

    ``lang`` is used as the declared language and ``source`` as the host. The text model is trained on the labelled
    documents in ``sf_dir``.
    """
    model = fit_text_model(read_corpus_table(spark, sf_dir, "documents"))
    predictions = identify_languages(
        _nest_columns(docs),
        model,
        F.col("text"),
        F.col("rest.lang"),
        F.col("rest.source"),
    )
    return _unnest_columns(
        predictions.filter("accepted"), docs, lang=F.coalesce("rest.lang", "language")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20 words or more, keeping the first occurrence, and drop documents that lose all words."""
    deduplicated = remove_repeats(_nest_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _replace_text(deduplicated, docs, "kept_text", F.col("n_removed") > 0)


def cut_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the benchmark items in ``sf_dir``, and drop documents that are mostly contaminated."""
    annotated = find_leaks(
        _nest_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    filtered = annotated.filter(F.col("n_hit") <= MAX_LEAKED_SHARE * F.col("n_words"))
    return _replace_text(filtered, docs, "clean_text", F.col("n_hit") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4,096-token sequence."""
    return pack_examples(
        docs.select("doc_id", "text"), tokenizer_file(TOKENIZER), END_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the non-text columns in a struct so operator outputs cannot overwrite them."""
    passthrough_cols = [column(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*passthrough_cols).alias("rest"))


def _unnest_columns(
    nested_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    expressions = {"text": F.col("text"), **overrides}
    return nested_df.select(
        *(
            expressions.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def _replace_text(
    nested_df: DataFrame, docs: DataFrame, text_col: str, is_changed: Column
) -> DataFrame:
    n_chars = F.when(is_changed, F.length(text_col)).otherwise(F.col("rest.n_chars"))
    return _unnest_columns(nested_df, docs, text=F.col(text_col), n_chars=n_chars)
