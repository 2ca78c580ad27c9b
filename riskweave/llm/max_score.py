"""MaxScore ranking (Turtle and Flood, 1995) within one index segment, with upper bounds on term pairs.

A term's impact is its contribution to a document's score. Two terms rarely reach their maximum impacts in the same
document, so their joint maximum is a tighter upper bound than the sum of their individual maxima.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# A pair is only used to tighten bounds if its terms are at most this far apart in the query's term order.
MAX_PAIR_DISTANCE = 4


class Postings(NamedTuple):
    """A posting list: sorted document indices (``places``), the term's ``impacts`` and their maximum (``highest``)."""

    places: np.ndarray
    impacts: np.ndarray
    highest: int


class PairPostings(NamedTuple):
    """The indices (``places``) of documents that contain both terms of a pair, and the maximum combined impact."""

    places: np.ndarray
    joint_highest: int


def intersect_postings(left: Postings, right: Postings) -> PairPostings:
    """Intersect two posting lists. An empty result gives the tightest bound, as no document gets both impacts."""
    idx = left.places[:-1].searchsorted(right.places)
    is_match = left.places[idx] == right.places
    return PairPostings(
        right.places[is_match],
        int((left.impacts[idx] + right.impacts).max(initial=0, where=is_match)),
    )


@dataclass
class Segment:
    """Posting lists for selected terms and pairs over ``size`` documents. ``n_scored`` counts evaluated postings."""

    size: int
    lists: Mapping[int, Postings]
    pairs: Mapping[tuple[int, int], PairPostings]
    n_scored: int = 0

    def bounds(self, terms: Sequence[int]) -> list[int]:
        """Return a score upper bound for each prefix of ``terms``, using the best choice of disjoint pairs."""
        max_impacts = [self.lists[term].highest for term in terms]
        bounds = [0]
        for last, term in enumerate(terms):
            bound = bounds[last] + max_impacts[last]
            for first in range(max(last - MAX_PAIR_DISTANCE, 0), last):
                if pair := self.pairs.get((terms[first], term)):
                    pair_bound = max(
                        pair.joint_highest, max_impacts[first], max_impacts[last]
                    )
                    bound = min(
                        bound,
                        bounds[first] + sum(max_impacts[first + 1 : last]) + pair_bound,
                    )
            bounds.append(bound)
        return bounds

    def search(
        self, query: Sequence[int], top: int, min_score: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and scores of documents scoring at least ``min_score``, including the ``top`` and all ties.

        Query terms must be sorted by ascending weight and are processed in reverse. Posting lists are scanned in full
        only while an unseen document could still reach the threshold. The rest are only probed for existing candidates.
        """
        terms = [term for term in query if term in self.lists]
        bounds = self.bounds(terms)
        scores = np.zeros(self.size, np.int64)
        while bounds[len(terms)] >= min_score:
            doc_indices, impacts, _ = self.lists[terms.pop()]
            scores[doc_indices] += impacts
            self.n_scored += len(doc_indices)
            min_score = _update_score_threshold(min_score, scores[doc_indices], top)

        candidates = np.flatnonzero(scores >= min_score - bounds[len(terms)])
        scores = scores[candidates]
        while terms and len(candidates):
            doc_indices, impacts, _ = self.lists[terms.pop()]
            idx = doc_indices[:-1].searchsorted(candidates)
            scores += impacts[idx] * (doc_indices[idx] == candidates)
            self.n_scored += len(candidates)
            min_score = _update_score_threshold(min_score, scores, top)
            is_competitive = (
                scores + self._prospects(candidates, terms, bounds) >= min_score
            )
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
        return candidates, scores

    def _prospects(
        self, candidates: np.ndarray, terms: Sequence[int], bounds: Sequence[int]
    ) -> np.ndarray | int:
        """Return an upper bound on what ``terms`` can add to each candidate's score.

        A candidate missing from the pair postings of the last two terms can match at most one of them.
        """
        bound = bounds[len(terms)]
        pair = self.pairs.get(tuple(terms[-2:]))
        if pair is None or not len(pair.places):
            return bound
        single_match_bound = bounds[len(terms) - 2] + max(
            self.lists[term].highest for term in terms[-2:]
        )
        has_both_terms = (
            pair.places[pair.places[:-1].searchsorted(candidates)] == candidates
        )
        return np.where(has_both_terms, bound, min(bound, single_match_bound))


def _update_score_threshold(min_score: int, scores: np.ndarray, top: int) -> int:
    """Raise the threshold to the lowest of the current ``top`` scores. This is safe because scores never decrease."""
    return (
        max(min_score, int(np.partition(scores, -top)[-top]))
        if len(scores) >= top
        else min_score
    )
