"""Hashed TF-IDF vectors of short texts.

Text is lowercased and split on each ASCII whitespace character. Punctuation and accents are preserved, there is no
stop word removal or stemming, and null is treated as an empty string. Feature hashing gives fixed-size vectors, so no
vocabulary needs to be stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    NGram,
    SQLTransformer,
    Tokenizer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.vectors import active_indices
from featureworks.sources.storage import create_small_df

N_HASH_BUCKETS = 2000
WEIGHTS_SCHEMA = "slot int, n_documents bigint, doc_freq bigint, idf double"

_DOC_COUNT_SENTINEL = -1


def tokenize(df: DataFrame, column: str) -> DataFrame:
    """Add a ``tokens`` column. Leading and interior empty tokens are kept; trailing ones are dropped."""
    return PipelineModel(_token_stages(column)).transform(df).drop("_text")


def hashing_tf(df: DataFrame, n_buckets: int = N_HASH_BUCKETS) -> DataFrame:
    """Add ``tf``, a sparse vector counting the ``tokens`` in each hash bucket. Colliding tokens share a count."""
    return _hashing_stage(n_buckets).transform(df)


def explode_tokens(
    df: DataFrame, column: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``token`` occurrence; ``is_first`` flags one occurrence per token and input row."""
    sorted_tokens = tokenize(df, column).select(
        *keep_columns, F.sort_array("tokens").alias("tokens")
    )
    # posexplode_outer stops Catalyst from inferring a non-empty filter, which would tokenize every row again.
    exploded = sorted_tokens.select(
        "*", F.posexplode_outer("tokens").alias("position", "token")
    ).filter("token IS NOT NULL")
    return exploded.selectExpr(
        *keep_columns, "token", "NOT token <=> get(tokens, position - 1) AS is_first"
    )


def add_hash_bucket(tokens: DataFrame, n_buckets: int = N_HASH_BUCKETS) -> DataFrame:
    """Add ``slot``, the hash bucket of each ``token``.

    Uses MLlib because Spark SQL's ``hash`` handles trailing bytes differently.
    """
    hashed = hashing_tf(tokens.withColumn("tokens", F.array("token")), n_buckets)
    return hashed.select(*tokens.columns, active_indices(F.col("tf"))[0].alias("slot"))


@dataclass(frozen=True, eq=False)
class TermWeights:
    """Inverse document frequencies, stored as counts so that weights fitted on two corpora can be merged with ``+``.

    With ``pairs``, the terms are space-joined bigrams of the non-empty tokens instead of single tokens.
    """

    n_documents: int
    doc_freq: np.ndarray
    pairs: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        n_buckets: int = N_HASH_BUCKETS,
        pairs: bool = False,
    ) -> Self:
        """Compute document frequencies in a single pass. Each task shuffles at most one count per hash bucket."""
        stages = _term_frequency_stages(column, n_buckets, pairs)
        active_buckets = F.array_append(
            active_indices(F.col(stages[-1].getOutputCol())), _DOC_COUNT_SENTINEL
        )
        buckets = (
            PipelineModel(stages)
            .transform(df.select(column))
            .select(F.explode(active_buckets).alias("slot"))
        )
        counts = dict(buckets.groupBy("slot").count().collect())
        return cls(
            counts.get(_DOC_COUNT_SENTINEL, 0),
            np.array([counts.get(bucket, 0) for bucket in range(n_buckets)]),
            pairs,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load weights from a table with one row per hash bucket."""
        rows = sorted(table.select("slot", "n_documents", "doc_freq").collect())
        return cls(rows[0].n_documents, np.array([row.doc_freq for row in rows]))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per hash bucket, including empty buckets."""
        bucket_stats = enumerate(zip(self.doc_freq.tolist(), self.idf.tolist()))
        return create_small_df(
            spark,
            ((bucket, self.n_documents, *stats) for bucket, stats in bucket_stats),
            WEIGHTS_SCHEMA,
        )

    def __add__(self, other: Self) -> Self:
        return type(self)(
            self.n_documents + other.n_documents,
            self.doc_freq + other.doc_freq,
            self.pairs,
        )

    @property
    def n_slots(self) -> int:
        return len(self.doc_freq)

    @property
    def idf(self) -> np.ndarray:
        return np.log((self.n_documents + 1) / (self.doc_freq + 1))

    @property
    def output_column(self) -> str:
        return "pair_tfidf" if self.pairs else "tfidf"

    def transform(self, df: DataFrame, column: str) -> DataFrame:
        """Add the sparse vectors ``tf`` and ``tfidf``, or ``pair_tf`` and ``pair_tfidf``. They are not normalised."""
        return (
            PipelineModel(self.stages(column))
            .transform(df)
            .drop("_text", "tokens", "_words", "_pairs")
        )

    def stages(self, column: str | None) -> list[Transformer]:
        """Return ``transform`` as built-in Spark ML stages, which can be saved and loaded without this library.

        If ``column`` is None, the stages reuse the tokens produced by upstream stages.
        """
        stages = _term_frequency_stages(column, self.n_slots, self.pairs)
        column_params = {
            "inputCol": stages[-1].getOutputCol(),
            "outputCol": self.output_column,
        }
        return [
            *stages,
            ElementwiseProduct(scalingVec=Vectors.dense(self.idf), **column_params),
        ]


def _term_frequency_stages(
    column: str | None, n_buckets: int, pairs: bool
) -> list[Transformer]:
    token_stages = _token_stages(column) if column else []
    if not pairs:
        return [*token_stages, _hashing_stage(n_buckets)]
    return [
        *token_stages,
        SQLTransformer(
            statement="SELECT *, array_remove(tokens, '') AS _words FROM __THIS__"
        ),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        HashingTF(inputCol="_pairs", outputCol="pair_tf", numFeatures=n_buckets),
    ]


def _token_stages(column: str) -> list[Transformer]:
    return [
        SQLTransformer(
            statement=f"SELECT *, coalesce(`{column}`, '') AS _text FROM __THIS__"
        ),
        Tokenizer(inputCol="_text", outputCol="tokens"),
    ]


def _hashing_stage(n_buckets: int) -> HashingTF:
    return HashingTF(inputCol="tokens", outputCol="tf", numFeatures=n_buckets)
