"""Sorted runs of byte strings with longest common prefix (LCP) arrays (Bingmann, Sanders and Schimek, 2020).

Runs are front-coded: each string is stored as its LCP length with the previous string, plus the remaining bytes.
The LCP lengths also let a loser tree merge runs without comparing known prefixes again (Ng and Kakehi, 2008).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# (string, LCP length with the previous string, row index)
Entry = tuple[bytes, int, int]

_EXHAUSTED: Entry = (b"", -1, -1)

_STRINGS_PER_BATCH = 4096


def common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return each string's LCP length with the previous string, or 0 for the first."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    width = int(lengths.max(initial=0)) + 1
    lcps = np.zeros(len(strings), np.int64)
    for start in range(1, len(strings), _STRINGS_PER_BATCH):
        byte_matrix = (
            np.array(strings[start - 1 : start + _STRINGS_PER_BATCH], f"S{width}")
            .view(np.uint8)
            .reshape(-1, width)
        )
        mismatches = byte_matrix[1:] != byte_matrix[:-1]
        mismatches[:, -1] = True
        lcps[start : start + _STRINGS_PER_BATCH] = mismatches.argmax(axis=1)
    return np.minimum(lcps, np.minimum(lengths, np.roll(lengths, 1)))


def encode_run(
    strings: Sequence[bytes],
    lcps: np.ndarray,
    payload: np.ndarray,
    compressor: zstandard.ZstdCompressor,
) -> bytes:
    """Front-code and compress sorted strings, each with one row of integer ``payload``.

    The integers are byte-shuffled (their bytes grouped by significance) before compression.
    """
    lcps = np.append(0, lcps[1:])
    tails = [string[lcp:] for string, lcp in zip(strings, lcps.tolist(), strict=True)]
    table = np.column_stack(
        [lcps, np.fromiter(map(len, tails), np.int64), payload]
    ).astype("<i8", order="C")
    header = np.array(table.shape, "<i8")
    return compressor.compress(
        b"".join([header.tobytes(), table.view(np.uint8).T.tobytes(), *tails])
    )


def decode_run(
    encoded: bytes, start_index: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[Iterator[Entry], np.ndarray]:
    """Return a run's lazily decoded entries, indexed from ``start_index``, and its payload array."""
    content = decompressor.decompress(encoded)
    n_rows, n_columns = np.frombuffer(content, "<i8", 2).tolist()
    table = (
        np.frombuffer(content, np.uint8, 8 * n_rows * n_columns, 16)
        .reshape(-1, n_rows)
        .T.copy()
        .view("<i8")
    )

    def iter_entries() -> Iterator[Entry]:
        string, offset = b"", 16 + table.nbytes
        for row_index, (lcp, tail_length) in enumerate(
            zip(table[:, 0].tolist(), table[:, 1].tolist(), strict=True), start_index
        ):
            string = string[:lcp] + content[offset : offset + tail_length]
            offset += tail_length
            yield string, lcp, row_index

    return iter_entries(), table[:, 2:]


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge one or more sorted runs into a single run with updated LCP lengths.

    Each node of the loser tree stores the losing run and its LCP with the winner. When the winner's successor is
    replayed up the same path, the string that has the longer LCP with the previous winner sorts first. Bytes are
    compared only on a tie, starting after the known prefix.
    """
    n_runs = len(runs)
    heads = [next(run, _EXHAUSTED) for run in runs]
    losers, loser_lcps = [0] * n_runs, [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        if _EXHAUSTED in (heads[left], heads[right]):
            left_wins, loser_lcps[node] = heads[right] is _EXHAUSTED, -1
        else:
            left_wins, loser_lcps[node] = _compare_from_prefix(
                heads[left][0], heads[right][0], 0
            )
        winners[node], losers[node] = (left, right) if left_wins else (right, left)
    winner = winners[1]
    winner_lcp = heads[winner][1]
    while winner_lcp >= 0:
        string, _, row_index = heads[winner]
        yield string, winner_lcp, row_index
        heads[winner] = head = next(runs[winner], _EXHAUSTED)
        winner_lcp = head[1]
        node = (n_runs + winner) >> 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > winner_lcp:
                loser_lcps[node], winner_lcp = winner_lcp, loser_lcp
                losers[node], winner = winner, losers[node]
            elif loser_lcp == winner_lcp >= 0:
                still_wins, loser_lcps[node] = _compare_from_prefix(
                    heads[winner][0], heads[losers[node]][0], winner_lcp
                )
                if not still_wins:
                    losers[node], winner = winner, losers[node]
            node >>= 1


def _compare_from_prefix(left: bytes, right: bytes, lcp: int) -> tuple[bool, int]:
    """Return ``left <= right`` and their LCP length, assuming that the first ``lcp`` bytes match."""
    try:
        while left[lcp] == right[lcp]:
            lcp += 1
    except IndexError:
        return len(left) <= len(right), lcp
    return left[lcp] < right[lcp], lcp
