"""Language identification that combines document text and metadata using Bayes' rule.

    P(language | evidence) ~ P(text | language) P(declared | language) P(suffix | language) P(language | host)

The text likelihood comes from a naive Bayes model of byte trigrams. Host priors are learned from the corpus itself:
text-only posteriors are summed by host, domain, top-level domain (TLD, or suffix) and corpus, and each level is
smoothed towards its parent. Text evidence dominates for long documents, while short ones rely more on their markup
and host prior.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.llm.frames import (
    PassthroughColumns,
    add_columns,
    salted_lookup_join,
    broadcast_model,
    column,
    split_batches,
    stored,
)
from featureworks.llm.words import ALPHABETIC, concat_utf8
from featureworks.operators.joins import HOT_KEY_FRACTION, lookup_join

MAX_LANGUAGES = 256

# Country-code TLDs, grouped by their dominant language.
SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_SLOT_BITS = 17
_LEVELS = ("corpus", "suffix", "domain", "host")
_RESULT_SCHEMA = (
    "language string, confidence double, text_language string, accepted boolean"
)


@dataclass(frozen=True)
class FusionSettings:
    """Evidence weights and acceptance thresholds.

    ``declared_trust`` and ``suffix_trust`` are the probabilities that each hint is informative rather than random.
    Each level's prior weights its parent as a pseudocount of ``smoothing`` documents. Trigrams overlap, so their log
    likelihoods are scaled by ``text_weight``. A document is accepted if its confidence is at least ``min_confidence``
    and at least ``min_known_share`` of its trigrams were seen in training.
    """

    declared_trust: float = 0.85
    suffix_trust: float = 0.6
    smoothing: float = 10.0
    text_weight: float = 1 / 3
    min_confidence: float = 0.6
    min_known_share: float = 0.5


@dataclass(frozen=True)
class TextModel:
    """Per-language log probabilities of hashed trigrams, with a mask of the trigrams seen in training."""

    languages: list[str]
    log_probabilities: np.ndarray
    seen: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log likelihood per language and fraction of known trigrams (NaN if it has no trigrams)."""
        slots, offsets = _trigram_slots(texts)
        nonempty = np.flatnonzero(np.diff(offsets))
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        coverage = np.full(len(texts), np.nan)
        for lang_idx, log_probs in enumerate(self.log_probabilities):
            log_likelihoods[nonempty, lang_idx] = np.add.reduceat(
                log_probs[slots], offsets[nonempty], dtype=np.float64
            )
        coverage[nonempty] = (
            np.add.reduceat(self.seen[slots], offsets[nonempty], dtype=np.int64)
            / np.diff(offsets)[nonempty]
        )
        return log_likelihoods, coverage


def fit_text_model(
    labelled: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    rows_per_language: int = 5000,
) -> TextModel:
    """Fit a trigram model on about ``rows_per_language`` full texts per language, sampled by text hash.

    Rows with a missing label or text are ignored. If no rows remain, the model has no languages and accepts nothing.
    """
    rows = labelled.select(
        extract_primary_subtag(column(language_col)), column(text_col).cast("string")
    )
    rows = rows.toDF("tag", "text").dropna()
    label_counts = dict(
        rows.groupBy("tag").count().orderBy("tag").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    counts = np.zeros((len(label_counts), 2**_SLOT_BITS))
    if label_counts:
        indexed = rows.select(
            _language_index(list(label_counts), F.col("tag")).alias("language"), "text"
        )
        in_sample = (
            F.pmod(
                F.xxhash64("text"),
                F.get(F.lit(list(label_counts.values())), "language"),
            )
            < rows_per_language
        )
        partial_counts = indexed.filter(in_sample).mapInArrow(
            _count_trigrams, "cell bigint, n bigint"
        )
        # Safe to collect: at most one row per language and hash slot.
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    smoothed = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    return TextModel(
        list(label_counts), np.log(smoothed).astype(np.float32), counts.any(axis=0)
    )


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    text: Column,
    declared: Column | None = None,
    host: Column | None = None,
    fusion: FusionSettings = FusionSettings(),
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Add each row's most probable ``language``, along with ``confidence``, ``text_language`` and ``accepted``.

    ``text_language`` is the text-only prediction. These four columns replace input columns of the same name, and
    columns in ``drop`` are removed. A null or unknown ``declared`` tag or ``host`` contributes no evidence. A text
    that is null, has no letters or uses a script unknown to the model gets three nulls and is not accepted.
    Duplicate rows all count towards the host prior, but each row is excluded from its own (leave-one-out). Ties
    resolve to the first tag.
    """
    null_string = F.lit(None).cast("string")
    inputs = {
        "text": text.cast("string"),
        "declared": _language_index(
            model.languages,
            extract_primary_subtag(null_string if declared is None else declared),
        ),
        "host": F.coalesce(F.lower(null_string if host is None else host), F.lit("")),
    }
    passthrough = PassthroughColumns(docs, inputs, _RESULT_SCHEMA, drop)
    if not model.languages:
        defaults = (null_string, null_string.cast("double"), null_string, F.lit(False))
        return (
            passthrough.rows.drop(*inputs)
            .select("*", *defaults)
            .toDF(*passthrough.names)
        )
    model_bc = broadcast_model(docs.sparkSession, model)

    def compute_posteriors(batch: pa.RecordBatch) -> list:
        return [_text_posteriors(*model_bc.value.judge(batch["text"]), fusion).tolist()]

    texts = passthrough.rows.select("host", "text")
    posteriors = add_columns(
        texts,
        {"text": F.col("text")},
        compute_posteriors,
        "votes array<double>",
        drop=["text"],
    )
    hosts, hot_keys = _sum_posteriors_by_level(posteriors, model.languages)
    joined = lookup_join(passthrough.rows, hosts, ["host"], "left", hot_keys)
    evidence = {
        name: F.col(name) for name in ("text", "declared", *hosts.drop("host").columns)
    }
    temp_cols = ["host", *evidence]
    predictions = add_columns(
        joined,
        evidence,
        lambda batch: _fuse_evidence(batch, model_bc.value, fusion),
        _RESULT_SCHEMA,
        temp_cols,
    )
    return predictions.toDF(*passthrough.names)


def identify_pages(
    pages: DataFrame,
    model: TextModel,
    url_col: str = "url",
    html_col: str = "html",
    fusion: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Run ``identify_languages`` on each page's visible text, declared language and host, dropping the HTML column."""
    html = column(html_col)
    evidence = (
        extract_visible_text(html),
        extract_markup_language(html),
        extract_host(column(url_col)),
    )
    return identify_languages(pages, model, *evidence, fusion, drop=(html_col,))


def extract_primary_subtag(tag: Column) -> Column:
    """Return the lowercase primary subtag of a language tag such as ``pt-BR``, or null if there is none."""
    return F.nullif(
        F.lower(F.regexp_extract(tag.cast("string"), r"^\s*([A-Za-z]+)", 1)), F.lit("")
    )


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles, comments, tags and character references from HTML."""
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
    )
    return F.regexp_replace(html, markup_pattern, " ")


def extract_markup_language(html: Column) -> Column:
    """Return the language declared on the ``html`` element, falling back to a Content-Language ``meta`` element."""
    patterns = (
        r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
    )
    return F.coalesce(
        *(
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in patterns
        )
    )


def extract_host(url: Column) -> Column:
    """Return a URL's hostname without user info, port or trailing dot, or an empty string if there is none."""
    return F.rtrim(
        F.regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1),
        F.lit("."),
    )


def _language_index(languages: list[str], tag: Column) -> Column:
    """Return the zero-based index of ``tag`` in ``languages``, or -1 if it is absent."""
    return (
        F.coalesce(
            F.array_position(F.lit(languages).cast("array<string>"), tag), F.lit(0)
        )
        - 1
    ).cast("int")


def _trigram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of the trigram centered on each letter byte, and per-text offsets into the slots."""
    raw, offsets = concat_utf8(pc.utf8_lower(texts))
    data = np.frombuffer(b" " + raw.translate(ALPHABETIC) + b"  ", np.uint8)
    letter_positions = np.flatnonzero(data[1:] != ord(" "))
    trigrams = np.ndarray(len(raw), "<u4", data, strides=(1,))[
        letter_positions
    ] & np.uint32(0xFFFFFF)
    slots = (trigrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOT_BITS)
    return slots.astype(np.intp), np.searchsorted(letter_positions, offsets)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        slots, offsets = _trigram_slots(batch["text"])
        languages = np.repeat(
            batch["language"].to_numpy().astype(np.int64), np.diff(offsets)
        )
        flat_indices, counts = np.unique(
            (languages << _SLOT_BITS) + slots, return_counts=True
        )
        yield pa.record_batch({"cell": flat_indices, "n": counts})


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _text_posteriors(
    log_likelihoods: np.ndarray, coverage: np.ndarray, fusion: FusionSettings
) -> np.ndarray:
    """Return text-only posteriors, rounded to multiples of 1/1024 so that sums are exact in any order."""
    posterior = (
        _softmax(fusion.text_weight * log_likelihoods)
        * (coverage >= fusion.min_known_share)[:, None]
    )
    return np.round(posterior * 1024) / 1024


def _sum_posteriors_by_level(
    posteriors: DataFrame, languages: list[str]
) -> tuple[DataFrame, list[int]]:
    """Return one row per host with its posterior sums at each level and its TLD hint, plus the hashes of hot hosts."""

    def sum_elementwise(name: str) -> Column:
        return F.array(*(F.sum(F.col(name)[index]) for index in range(len(languages))))

    by_host = posteriors.groupBy("host").agg(
        sum_elementwise("votes").alias("host_votes"), F.count("*").alias("n_rows")
    )
    domain_pattern = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.(?=..$))?[^.]+)$"
    host_parts = {
        "domain": F.regexp_extract("host", domain_pattern, 1),
        "suffix": F.regexp_extract("host", r"\.([^.]+)$", 1),
    }
    hosts = stored(by_host.withColumns(host_parts))
    corpus_totals, n_rows = hosts.agg(
        sum_elementwise("host_votes"), F.sum("n_rows")
    ).first()
    # Safe to collect: fewer than 1 / HOT_KEY_FRACTION hosts can exceed this threshold.
    hot_hosts = hosts.filter(F.col("n_rows") > HOT_KEY_FRACTION * (n_rows or 0))
    hot_keys = [key for (key,) in hot_hosts.select(F.xxhash64("host")).collect()]

    domains = stored(
        hosts.groupBy("domain", "suffix").agg(
            sum_elementwise("host_votes").alias("domain_votes")
        )
    )
    suffixes = domains.groupBy("suffix").agg(
        sum_elementwise("domain_votes").alias("suffix_votes")
    )
    tld_hint = F.coalesce(
        *(F.when(F.col("suffix").isin(*tlds), tag) for tag, tlds in SUFFIXES.items())
    )
    parents = salted_lookup_join(
        domains,
        suffixes.withColumn("hinted", _language_index(languages, tld_hint)),
        "suffix",
    ).drop("suffix")
    levels = salted_lookup_join(
        hosts.select("host", "domain", "host_votes"), parents, "domain"
    ).drop("domain")
    return (
        stored(
            levels.withColumn(
                "corpus_votes", F.lit(corpus_totals).cast("array<double>")
            )
        ),
        hot_keys,
    )


def _hint_likelihood(hints: pa.Array, trust: float, n_languages: int) -> np.ndarray:
    return (1 - trust) / n_languages + trust * (
        hints.to_numpy()[:, None] == np.arange(n_languages)
    )


def _fuse_evidence(
    batch: pa.RecordBatch, model: TextModel, fusion: FusionSettings
) -> list:
    log_likelihoods, coverage = model.judge(batch["text"])
    text_posterior = _text_posteriors(log_likelihoods, coverage, fusion)
    n_languages = len(model.languages)
    prior = np.full(text_posterior.shape, 1 / n_languages)
    for level in _LEVELS:
        other_counts = np.maximum(
            batch[f"{level}_votes"].flatten().to_numpy().reshape(text_posterior.shape)
            - text_posterior,
            0,
        )
        prior = (other_counts + fusion.smoothing * prior) / (
            other_counts.sum(axis=1, keepdims=True) + fusion.smoothing
        )
    prior *= _hint_likelihood(batch["declared"], fusion.declared_trust, n_languages)
    prior *= _hint_likelihood(batch["hinted"], fusion.suffix_trust, n_languages)
    posterior = _softmax(fusion.text_weight * log_likelihoods + np.log(prior))

    has_coverage = coverage >= fusion.min_known_share
    tags = np.array(model.languages)
    confidence = posterior.max(axis=1)
    predictions = (
        tags[posterior.argmax(axis=1)],
        confidence,
        tags[log_likelihoods.argmax(axis=1)],
    )
    accepted = has_coverage & (confidence >= fusion.min_confidence)
    return [*(pa.array(values, mask=~has_coverage) for values in predictions), accepted]
