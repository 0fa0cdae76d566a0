"""Detect licence notices anywhere in a text using MinHash LSH.

Templates are grouped by length. For each group, the text is split into sliding windows that overlap
enough for any notice to fit entirely in one. This gives a lower bound on the Jaccard similarity of
that window and the template, and the group uses enough MinHash bands to make a collision at that
bound almost certain. Each collision yields a candidate template, which is verified by its exact
containment: the fraction of its shingles that appear in the window.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.license_templates import TEMPLATES
from skyledger.llm.ragged import Ragged, concat_ranges
from skyledger.llm.tasks import map_slices, select_texts
from skyledger.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedBatch,
    mix_hashes,
    permutation_multipliers,
    shingles,
    split_words,
)

MAX_TEMPLATE_BYTES = 16 * 2**20
_FILTER_BITS = 22


@dataclass(frozen=True)
class MatchConfig:
    """Shingling and LSH parameters for template matching.

    A window matches if it contains at least a `containment` fraction of a template's
    `shingle_words`-word shingles. Each band has `band_rows` MinHash values, and `miss` is the
    false negative probability for a notice right at the containment threshold.
    """

    shingle_words: int = 3
    containment: float = 0.8
    band_rows: int = 2
    miss: float = 1e-6

    def n_bands(self, similarity: float) -> int:
        """Return the fewest bands with a false negative rate within `miss` at a Jaccard similarity."""
        collision_prob = similarity**self.band_rows
        return (
            1
            if collision_prob >= 1
            else math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
        )


class _Template(NamedTuple):
    license: str
    shingles: np.ndarray
    needed: int


class _Match(NamedTuple):
    """A template match, with fields ordered so that the best match compares greatest."""

    n_shared: int
    containment: float
    license: str
    first: int
    last: int


class _LengthGroup:
    """LSH index and window parameters for templates spanning at most `max_span` shingles."""

    def __init__(self, max_span: int, templates: list[_Template], config: MatchConfig):
        self.templates = templates
        self.stride = max(max_span // 2, 1)
        self.width = max_span + self.stride - 1
        self.needed = min(template.needed for template in templates)
        min_similarity = min(
            t.needed / (self.width + len(t.shingles) - t.needed) for t in templates
        )
        n_hashes = config.n_bands(min_similarity) * config.band_rows
        self._multipliers = permutation_multipliers(n_hashes).reshape(
            -1, config.band_rows, 1
        )
        self._owners = defaultdict(list)
        for template_idx, template in enumerate(templates):
            for band in self._bands(template.shingles):
                self._owners[band].append(template_idx)

    def _bands(self, window: np.ndarray) -> list[int]:
        chunks = np.array_split(window, len(window) // 1024 + 1)
        signature = np.minimum.reduce(
            [(self._multipliers * chunk).min(axis=2) for chunk in chunks]
        )
        return mix_hashes(signature).sum(axis=1).tolist()

    def windows(self, hashes: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's text index and its start and end offsets in `hashes.values`."""
        counts = -(-hashes.sizes // self.stride)
        text_indices = np.repeat(np.arange(len(hashes)), counts)
        starts = hashes.bounds[text_indices] + self.stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        return (
            text_indices,
            starts,
            np.minimum(starts + self.width, hashes.bounds[text_indices + 1]),
        )

    def matches(self, window: np.ndarray, start: int) -> Iterator[_Match]:
        """Yield a match for each LSH candidate template that meets the containment threshold."""
        bands = self._owners.keys() & self._bands(window)
        for template_idx in {idx for band in bands for idx in self._owners[band]}:
            license_id, template_shingles, min_shared = self.templates[template_idx]
            shared, positions, _ = np.intersect1d(
                window, template_shingles, return_indices=True
            )
            if len(shared) >= min_shared:
                span = start + int(positions.min()), start + int(positions.max())
                yield _Match(
                    len(shared), len(shared) / len(template_shingles), license_id, *span
                )


class _LicenseScanner:
    def __init__(self, templates: Iterable[tuple[str, str]], config: MatchConfig):
        templates = list(templates)
        texts = pa.array([text for _, text in templates], pa.string())
        if texts.nbytes > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"scan with at most {MAX_TEMPLATE_BYTES} bytes of templates at a time"
            )
        words = split_words(texts, True, NOT_ALPHANUMERIC)
        if (words.codes.sizes < config.shingle_words).any():
            raise ValueError(f"a template needs at least {config.shingle_words} words")

        hashes = shingles(words, config.shingle_words)
        templates_by_span = defaultdict(list)
        for (license_id, _), template_hashes in zip(templates, hashes):
            distinct = np.unique(template_hashes)
            min_shared = max(math.ceil(config.containment * len(distinct) - 1e-9), 1)
            # Names and other insertions can make a notice up to 25% longer than its template.
            max_span = (
                1 << (len(template_hashes) + len(template_hashes) // 4 - 1).bit_length()
            )
            templates_by_span[max_span].append(
                _Template(license_id, distinct, min_shared)
            )
        self._groups = [
            _LengthGroup(*group, config) for group in templates_by_span.items()
        ]
        self._shingle_words = config.shingle_words
        self._familiar = np.zeros(2**_FILTER_BITS, bool)
        self._familiar[hashes.values >> (64 - _FILTER_BITS)] = True

    def _matches(self, words: TokenizedBatch) -> dict[int, set[_Match]]:
        hashes = shingles(words, self._shingle_words)
        matches_by_text = defaultdict(set)
        cumulative_hits = np.cumsum(
            np.append(False, self._familiar[hashes.values >> (64 - _FILTER_BITS)])
        )
        for group in self._groups:
            text_indices, starts, ends = group.windows(hashes)
            # A window with too few template shingles cannot match, so skip its MinHash signature.
            is_candidate = (
                cumulative_hits[ends] - cumulative_hits[starts] >= group.needed
            )
            for text_idx, start, end in zip(
                *(x[is_candidate].tolist() for x in (text_indices, starts, ends))
            ):
                offset = start - int(hashes.bounds[text_idx])
                matches_by_text[text_idx].update(
                    group.matches(hashes.values[start:end], offset)
                )
        return matches_by_text

    def notices(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the text index, licence, containment, start offset and excerpt of each notice."""
        words = split_words(texts, True, NOT_ALPHANUMERIC)
        text_bytes = Ragged.from_binary(texts)
        for text_idx, matches in self._matches(words).items():
            text = text_bytes[text_idx]
            offsets = words.offsets(text_idx)
            codes = words.codes[text_idx]
            char_offsets = np.cumsum(text & 0xC0 != 0x80) - 1 if matches else None
            covered = np.zeros(len(codes), bool)
            for match in sorted(matches, reverse=True):
                if not covered[match.first : match.last + 1].any():
                    covered[match.first : match.last + 1] = True
                    start = offsets[match.first]
                    last_word = match.last + self._shingle_words - 1
                    excerpt_bytes = text[
                        start : offsets[last_word]
                        + len(words.distinct[codes[last_word]])
                    ]
                    excerpt = excerpt_bytes.tobytes().decode()
                    yield text_idx, match.license, match.containment, char_offsets[
                        start
                    ], excerpt


def scan_licenses(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per notice: `doc_id`, `license`, `containment`, `start` and `excerpt`.

    `templates` are (licence, text) pairs totalling at most `MAX_TEMPLATE_BYTES`. They are shipped
    in the task closure, so no shuffle is needed. ASCII case, punctuation and spacing are ignored.
    `start` is the excerpt's zero-based character offset. When matches overlap, the one with the
    most shared shingles is reported; ties are broken by higher containment, then by greater name.

    Texts are scanned in full, and null or empty texts produce no rows. Every row is scanned,
    including duplicates and rows with a null id.
    """
    scanner = _LicenseScanner(templates, config)

    def scan_batch(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        text_indices, *columns = list(zip(*scanner.notices(texts))) or [()] * 5
        return doc_ids.take(pa.array(text_indices, pa.int64())), *columns

    schema = (
        "doc_id long, license string, containment double, start long, excerpt string"
    )
    return map_slices(select_texts(documents), scan_batch, schema)
