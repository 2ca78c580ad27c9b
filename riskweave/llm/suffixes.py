"""Sparse suffix sampling with minimizers, and duplicate window detection over the sorted suffixes.

A window is any substring of ``length`` bytes. Its anchor is the position of its minimizer: the ``anchor``-byte
substring with the smallest hash. The anchor depends only on the window's content, so identical windows have it at the
same offset and only suffixes starting at anchors need sorting. Adjacent windows usually share an anchor, and their
union is that anchor's fragment. Each suffix is stored as a rotated fragment: the bytes from the anchor to the end of
the fragment, followed by the bytes before the anchor.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from riskweave.llm.sorted_runs import common_prefix_lengths

# Column indices of a locations array: the two-part document key, the fragment's start offset in the document, and
# the anchor's offset in the fragment. In a spans array, the last column holds the span's end offset instead.
DOC, TIE, START, LEAD = range(4)
END = LEAD

# 2**32 divided by the golden ratio.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)

_BLOCK_BYTES = 2**16

# A document chunk: the two-part document key, the chunk's start offset, and its content.
Piece = tuple[int, int, int, bytes]


@dataclass(frozen=True)
class Anchoring:
    """Sampling of ``length``-byte windows by ``anchor``-byte minimizers. Equal sizes select every suffix."""

    length: int
    anchor: int

    def suffixes(
        self, pieces: Iterable[Piece]
    ) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """Yield the suffixes and locations for all windows in bounded blocks. Long pieces are split with overlap."""
        block, block_size = [], 0
        for doc, tie, start, content in pieces:
            for offset in range(0, len(content) - self.length + 1, _BLOCK_BYTES):
                block.append(
                    (
                        doc,
                        tie,
                        start + offset,
                        content[offset : offset + _BLOCK_BYTES + self.length - 1],
                    )
                )
                block_size += len(block[-1][-1])
                if block_size >= _BLOCK_BYTES:
                    yield self._suffixes_of(block)
                    block, block_size = [], 0
        if block:
            yield self._suffixes_of(block)

    def repeated_spans(
        self, suffixes: list[bytes], lcp: np.ndarray, locations: np.ndarray
    ) -> np.ndarray:
        """Return the span of each fragment that duplicates earlier windows.

        Expects sorted ``suffixes`` and their longest common prefix lengths, ``lcp``. Two windows starting ``lead``
        bytes before their anchors are equal if their suffixes match on the remaining bytes and their reversed
        prefixes match on ``lead`` bytes. All windows of a fragment overlap, so its duplicates form a single span.
        """
        max_lead = locations[:, LEAD]
        min_lead = max_lead - (np.fromiter(map(len, suffixes), np.int64) - self.length)
        rev_prefixes = [
            suffix[: -lead - 1 : -1]
            for suffix, lead in zip(suffixes, max_lead.tolist(), strict=True)
        ]
        order = sorted(range(len(rev_prefixes)), key=rev_prefixes.__getitem__)
        rev_lcp = common_prefix_lengths([rev_prefixes[row] for row in order])
        rev_ranks = np.argsort(order)
        corpus_order = np.lexsort(
            (locations[:, START] + max_lead, locations[:, TIE], locations[:, DOC])
        )
        max_dup_lead = np.full(len(locations), -1)
        min_dup_lead = np.full(len(locations), self.length)
        for lead in range(self.length - self.anchor + 1):
            rows = corpus_order[((min_lead <= lead) & (lead <= max_lead))[corpus_order]]
            suffix_ids = np.cumsum(lcp < self.length - lead)[rows]
            prefix_ids = np.cumsum(rev_lcp < lead)[rev_ranks[rows]]
            dup_rows = np.delete(
                rows,
                np.unique(
                    suffix_ids * (len(locations) + 1) + prefix_ids, return_index=True
                )[1],
            )
            max_dup_lead[dup_rows] = lead
            min_dup_lead[dup_rows] = np.minimum(min_dup_lead[dup_rows], lead)
        anchors = locations[:, START] + max_lead
        return np.column_stack(
            [
                locations[:, :START],
                anchors - max_dup_lead,
                anchors - min_dup_lead + self.length,
            ]
        )[max_dup_lead >= 0]

    def _suffixes_of(self, block: list[Piece]) -> tuple[list[bytes], np.ndarray]:
        content = b"".join(piece[-1] for piece in block)
        piece_sizes = np.array([len(piece[-1]) for piece in block])
        piece_ends = np.cumsum(piece_sizes)
        anchors = np.append(
            self._anchors(np.frombuffer(content, np.uint8)), np.full(self.length, -1)
        )
        anchors[piece_ends[:, None] - np.arange(1, self.length)] = -1
        bounds = np.flatnonzero(np.diff(anchors, prepend=-1))
        is_valid = anchors[bounds[:-1]] >= 0
        starts = bounds[:-1][is_valid]
        ends = bounds[1:][is_valid] - 1 + self.length
        anchor_pos = anchors[starts]
        piece_idx = piece_ends.searchsorted(starts, side="right")
        locations = np.column_stack(
            [
                np.array([piece[:-1] for piece in block], np.int64)[piece_idx],
                anchor_pos - starts,
            ]
        )
        locations[:, START] += starts - (piece_ends - piece_sizes)[piece_idx]
        fragment_bounds = zip(
            starts.tolist(), anchor_pos.tolist(), ends.tolist(), strict=True
        )
        return [
            content[anchor:end] + content[start:anchor]
            for start, anchor, end in fragment_bounds
        ], locations

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor, the leftmost on ties. Hashes and sliding minima are computed by doubling."""
        hashes = (data + np.uint32(1)) * _GOLDEN_RATIO_32
        width = 1
        while step := min(width, self.anchor - width):
            hashes = (
                (hashes ^ (hashes >> 15))[:-step] * _GOLDEN_RATIO_32 + hashes[step:]
            ) * _GOLDEN_RATIO_32
            width += step
        minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        width = 1
        while step := min(width, self.length - self.anchor + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        return minima & (2**31 - 1)


def extract_fragment(suffix: bytes, lead: int) -> bytes:
    """Undo a suffix's rotation and return its fragment in the original text order."""
    split_at = len(suffix) - lead
    return suffix[split_at:] + suffix[:split_at]


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document and return them sorted."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans[:, START], spans[:, TIE], spans[:, DOC]))]
    # Shift each document into a disjoint offset range so that one running maximum covers all documents.
    offsets = (
        np.append(0, np.cumsum((spans[1:, :START] != spans[:-1, :START]).any(axis=1)))
        << 32
    )
    max_ends = np.maximum.accumulate(offsets + spans[:, END])
    group_starts = np.flatnonzero(
        np.append(True, (offsets + spans[:, START])[1:] > max_ends[:-1])
    )
    return np.column_stack(
        [spans[group_starts, :END], np.maximum.reduceat(spans[:, END], group_starts)]
    )
