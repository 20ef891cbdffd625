"""Detect license notices using MinHash LSH over sliding windows, verifying candidate templates by containment.

A notice is a tiny part of a document, so documents are compared in windows. Templates are grouped into size classes.
A class of up to ``2 s`` shingles uses windows of ``4 s`` shingles with stride ``s``, so any passage of ``3 s`` shingles
fits entirely in some window. This gives a lower bound on the Jaccard similarity between a template and a matching
window, and each class uses enough LSH bands to reach the target recall at that bound.

The templates are static reference data, and their index is broadcast. Documents are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featureworks.llm.frames import add_columns, broadcast_model, column
from featureworks.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from featureworks.llm.words import ALPHANUMERIC, Words, ngram_hashes, mix64, pair_hashes

MAX_TEMPLATE_BYTES = 16 * 2**20

_MATCH_TYPE = (
    "struct<license:string,category:string,containment:double,start:bigint,end:bigint>"
)
_RESULT_SCHEMA = (
    f"licenses array<string>, category string, matches array<{_MATCH_TYPE}>"
)
_STRIDES_PER_WINDOW = 4
_FILTER_BITS = 24
_HASHES_PER_BATCH = 2**20


@dataclass(frozen=True)
class ScanSettings:
    """Matching and LSH settings for the license scan.

    A window matches if it contains at least the ``containment`` fraction of a template's distinct shingles, each
    ``shingle_words`` words long. Matching windows are retrieved with probability at least ``recall``, using bands of
    ``band_rows`` MinHash values.
    """

    shingle_words: int = 3
    containment: float = 0.8
    recall: float = 0.9999
    band_rows: int = 2

    def __post_init__(self):
        if not (
            0 < self.containment <= 1
            and 0 < self.recall < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(
                "Containment must lie in (0, 1] and recall in (0, 1), and both sizes must be positive."
            )

    def least_overlap(self, n_shingles: int) -> int:
        """Return the minimum number of template shingles a matching window must contain."""
        return math.ceil(round(self.containment * n_shingles, 9))

    def bands_for(self, n_shingles: int, window: int) -> int:
        """Return the fewest bands ``b`` with ``1 - (1 - J ** band_rows) ** b >= recall`` for the worst-case match."""
        overlap = self.least_overlap(n_shingles)
        jaccard = overlap / (window + n_shingles - overlap)
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(jaccard**self.band_rows))
        )


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Find the license notices in each document, ignoring ASCII case, ASCII punctuation and line breaks.

    Returns one row per input row, with the text column replaced by the sorted ``licenses``, their most restrictive
    ``category``, and the ``matches`` with their containment and half-open word spans. These replace input columns of
    the same name. Overlapping matches are resolved by highest containment, then longest template, then template
    order. A null text, or one without a notice, gets empty lists and a null category.
    """
    index_bc = broadcast_model(docs.sparkSession, TemplateIndex(templates, settings))

    def scan_batch(batch: pa.RecordBatch) -> list:
        matches_by_doc = index_bc.value.scan(batch["text"])
        categories = [
            max(
                (match["category"] for match in matches),
                key=CATEGORIES.index,
                default=None,
            )
            for matches in matches_by_doc
        ]
        return [
            [
                sorted({match["license"] for match in matches})
                for matches in matches_by_doc
            ],
            categories,
            matches_by_doc,
        ]

    return add_columns(
        docs,
        {"text": column(text_col).cast("string")},
        scan_batch,
        _RESULT_SCHEMA,
        drop=[text_col],
    )


class TemplateIndex:
    """Index of template shingle sets, with an LSH band table for each size class."""

    def __init__(self, templates: Sequence[LicenseTemplate], settings: ScanSettings):
        words = Words.split(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        if len(words.data) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"The templates hold more than {MAX_TEMPLATE_BYTES} bytes."
            )
        if any(
            n < settings.shingle_words or t.category not in CATEGORIES
            for t, n in zip(templates, words.counts())
        ):
            raise ValueError(
                f"Every template needs {settings.shingle_words} words and one of the known categories."
            )
        all_shingles = ngram_hashes(words.hashes(), settings.shingle_words)
        by_template = [
            all_shingles[start : end - settings.shingle_words + 1]
            for start, end in pairwise(words.bounds)
        ]
        self._templates = templates
        self._settings = settings
        self._sets = [set(shingles.tolist()) for shingles in by_template]
        self._may_be_known = np.zeros(2**_FILTER_BITS, bool)
        by_stride: dict[int, dict[int, np.ndarray]] = {}
        for template_idx, shingles in enumerate(by_template):
            self._may_be_known[_filter_slots(shingles)] = True
            by_stride.setdefault(
                2 ** max(math.ceil(math.log2(len(shingles))) - 1, 0), {}
            )[template_idx] = np.unique(shingles)
        self._classes = [
            _SizeClass(stride, shingle_sets, settings)
            for stride, shingle_sets in by_stride.items()
        ]

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return each text's matches, ordered by start position."""
        words = Words.split(texts, ALPHANUMERIC)
        shingles = ngram_hashes(words.hashes(), self._settings.shingle_words)
        ends = words.bounds[1:] - self._settings.shingle_words + 1
        filter_hits = np.flatnonzero(self._may_be_known[_filter_slots(shingles)])
        matches_by_doc: list[set] = [set() for _ in range(len(texts))]
        for size_class in self._classes:
            for doc_idx, start, end, template_idx in size_class.retrieve(
                shingles, words.bounds[:-1], ends, filter_hits
            ):
                if match := self._verify(
                    shingles[start:end].tolist(),
                    start - int(words.bounds[doc_idx]),
                    template_idx,
                ):
                    matches_by_doc[doc_idx].add(match)
        return [self._best_matches(matches) for matches in matches_by_doc]

    def _verify(
        self, window: list[int], offset: int, template_idx: int
    ) -> tuple | None:
        """Return a match tuple that sorts best first, or None if the window does not match the template."""
        template_shingles = self._sets[template_idx]
        matched_positions = [
            position
            for position, shingle in enumerate(window)
            if shingle in template_shingles
        ]
        overlap = len(template_shingles.intersection(window))
        if overlap < self._settings.least_overlap(len(template_shingles)):
            return None
        span = (
            offset + matched_positions[0],
            offset + matched_positions[-1] + self._settings.shingle_words,
        )
        return -overlap / len(template_shingles), -overlap, template_idx, *span

    def _best_matches(self, candidates: set) -> list[dict]:
        matches, covered_positions = [], set()
        for negated_containment, _, template_idx, start, end in sorted(candidates):
            if covered_positions.isdisjoint(range(start, end)):
                covered_positions.update(range(start, end))
                name, category, _ = self._templates[template_idx]
                span = {"start": start, "end": end}
                matches.append(
                    {
                        "license": name,
                        "category": category,
                        "containment": -negated_containment,
                        **span,
                    }
                )
        return sorted(matches, key=lambda match: match["start"])


def _filter_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


class _SizeClass:
    """LSH band table for the templates that share a window size."""

    def __init__(
        self, stride: int, shingle_sets: dict[int, np.ndarray], settings: ScanSettings
    ):
        self._stride = stride
        self._window = stride * _STRIDES_PER_WINDOW
        self._least_overlap = min(
            settings.least_overlap(len(shingles)) for shingles in shingle_sets.values()
        )
        n_bands = max(
            settings.bands_for(len(shingles), self._window)
            for shingles in shingle_sets.values()
        )
        self._seeds = mix64(
            np.arange(1, 1 + settings.band_rows * n_bands, dtype=np.uint64)
        ).reshape(-1, n_bands)
        self._holders: dict[int, list[int]] = {}
        for template_idx, shingles in shingle_sets.items():
            for key in self._band_keys(shingles[None])[0].tolist():
                self._holders.setdefault(key, []).append(template_idx)

    def retrieve(
        self,
        shingles: np.ndarray,
        doc_starts: np.ndarray,
        doc_ends: np.ndarray,
        filter_hits: np.ndarray,
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(doc_idx, start, end, template_idx)`` for each window and template that share a band key.

        ``filter_hits`` lists the positions whose shingles may occur in a template. A window with too few hits cannot
        pass exact verification, so its MinHash signature is not computed.
        """
        doc_indices, starts, ends = self._windows_over(
            filter_hits, doc_starts, doc_ends
        )
        batch_size = max(1, _HASHES_PER_BATCH // (self._window * self._seeds.size))
        for batch in (
            slice(offset, offset + batch_size)
            for offset in range(0, len(starts), batch_size)
        ):
            positions = np.minimum(
                starts[batch, None] + np.arange(self._window), ends[batch, None] - 1
            )
            windows = zip(
                doc_indices[batch].tolist(),
                starts[batch].tolist(),
                ends[batch].tolist(),
            )
            for window, keys in zip(
                windows, self._band_keys(shingles[positions]).tolist()
            ):
                for template_idx in {
                    template_idx
                    for key in self._holders.keys() & keys
                    for template_idx in self._holders[key]
                }:
                    yield *window, template_idx

    def _windows_over(
        self, filter_hits: np.ndarray, doc_starts: np.ndarray, doc_ends: np.ndarray
    ) -> list[np.ndarray]:
        min_starts = doc_starts[
            np.searchsorted(doc_starts, filter_hits, side="right") - 1
        ]
        max_starts = filter_hits - (filter_hits - min_starts) % self._stride
        starts = np.unique(
            np.maximum(
                max_starts[:, None] - np.arange(0, self._window, self._stride),
                min_starts[:, None],
            )
        )
        doc_indices = np.searchsorted(doc_starts, starts, side="right") - 1
        ends = np.minimum(starts + self._window, doc_ends[doc_indices])
        has_min_hits = (
            np.searchsorted(filter_hits, ends) - np.searchsorted(filter_hits, starts)
            >= self._least_overlap
        )
        return [doc_indices[has_min_hits], starts[has_min_hits], ends[has_min_hits]]

    def _band_keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash each band's MinHash values into one key per window and band."""
        keys = np.zeros((len(windows), self._seeds.shape[1]), np.uint64)
        for seeds in self._seeds:
            keys = pair_hashes(keys, mix64(windows[:, :, None] ^ seeds).min(axis=1))
        return keys
