"""An inverted trigram index that prefilters candidate texts for regular expression matching (Cox, 2012).

Queries use only lowercase ASCII trigrams, so one index serves both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np

from wearline.llm.batches import lengths_to_offsets

_MAX_EXACT_STRINGS = 32
# Non-ASCII letters that `re.IGNORECASE` treats as i, s and k.
_ASCII_CASE_FOLDS = {"İ": "i", "ı": "i", "ſ": "s", "\N{KELVIN SIGN}": "k"}


@dataclass(frozen=True)
class Query:
    """A boolean query: the AND of its terms if `needs_all`, otherwise their OR. Terms are trigrams or subqueries."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams in this query and its subqueries."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that every matching text satisfies, or `MATCH_ALL` if the pattern has no required trigram."""
    return _as_query(_analyse_sequence(syntax.parse(pattern.pattern, pattern.flags)))


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    alternatives = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(string[start : start + 3] for start in range(len(string) - 2))
        for string in known
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Return the exact strings that a sequence of regex nodes can match, or a query if there are too many."""
    conjuncts, exact_strings = [], {""}
    for node in nodes:
        node_matches = _analyse_node(*node)
        if isinstance(node_matches, Query):
            conjuncts += [exact_strings, node_matches]
            exact_strings = {""}
        elif len(exact_strings) * len(node_matches) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = node_matches
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_matches
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _merge_alternatives(branches: list[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyse_node(opcode: object, argument: object) -> set[str] | Query:
    match str(opcode), argument:
        case "LITERAL", code_point if code_point < 128:
            return {chr(code_point).lower()}
        case "IN", members:
            return _merge_alternatives([_analyse_node(*member) for member in members])
        case "BRANCH", (_, branches):
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in branches]
            )
        case ("SUBPATTERN", (*_, body)) | ("ATOMIC_GROUP", body):
            return _analyse_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            max_repeats,
            body,
        ):
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives([{""}, _analyse_sequence(body)])
            required = _analyse_sequence(list(body) * min(min_repeats, 3))
            return required if min_repeats == max_repeats <= 3 else _as_query(required)
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
    return MATCH_ALL


class TrigramIndex:
    """Inverted index over one batch of texts, mapping each vocabulary trigram to a sorted list of text indices."""

    def __init__(self, texts: Sequence[str], vocabulary: np.ndarray) -> None:
        casefolded = [_fold_case(text) + b"\xff" for text in texts]
        data = np.frombuffer(b"".join(casefolded), np.uint8).astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        positions = np.flatnonzero(vocabulary[codes])
        text_indices = (
            np.searchsorted(
                lengths_to_offsets([len(text) for text in casefolded]),
                positions,
                "right",
            )
            - 1
        )
        self._texts = len(texts)
        self._codes, self._holders = np.divmod(
            np.unique(codes[positions] * np.int64(len(texts)) + text_indices),
            len(texts),
        )

    @staticmethod
    def vocabulary(queries: Iterable[Query]) -> np.ndarray:
        """Return a mask of the trigrams used by the queries, since no other postings would ever be read."""
        mask = np.zeros(1 << 24, bool)
        mask[
            [
                _encode_trigram(trigram)
                for query in queries
                for trigram in query.trigrams()
            ]
        ] = True
        return mask

    def candidates(self, query: Query | str) -> np.ndarray:
        """Return the indices of the texts that satisfy a query."""
        if isinstance(query, str):
            return self._holders[
                slice(
                    *np.searchsorted(
                        self._codes,
                        [_encode_trigram(query), _encode_trigram(query) + 1],
                    )
                )
            ]
        if not query.terms:
            return np.arange(self._texts)
        postings = sorted(map(self.candidates, query.terms), key=len)
        return reduce(np.intersect1d if query.needs_all else np.union1d, postings)


def _encode_trigram(trigram: str) -> int:
    return int.from_bytes(trigram.encode())


def _fold_case(text: str) -> bytes:
    for letter, ascii_letter in _ASCII_CASE_FOLDS.items():
        text = text.replace(letter, ascii_letter)
    return text.encode().lower()
