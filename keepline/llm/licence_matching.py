"""Licence detection by sparse TF-IDF cosine similarity against licence templates."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from keepline.llm.batches import apply_text_udf
from keepline.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES

MIN_SIMILARITY = 0.6

# Prefilter: only passages containing one of these keywords are compared with the templates.
LICENCE_KEYWORDS = "licen[cs]e|copyright|permission|redistribut|warrant|rights reserved|public domain|released under"

_KEYWORD_PATTERN = re.compile(LICENCE_KEYWORDS)
_TERM = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s")
_MATCH_TYPE = pa.struct({"licence": pa.string(), "similarity": pa.float64()})


class LicenceMatcher:
    """An inverted index over the TF-IDF unit vectors of ``templates``, which maps each licence to its template texts.

    Terms are unigrams and bigrams, weighted by log term frequency and inverse document frequency (IDF). IDF is computed
    over the licences only, so a text's result does not depend on the other texts in the scan.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        min_similarity: float = MIN_SIMILARITY,
    ):
        self._min_similarity = min_similarity
        terms = {
            licence: [_count_terms(text.lower()) for text in texts]
            for licence, texts in sorted(templates.items())
        }
        doc_freqs = Counter(
            term
            for template_counts in terms.values()
            for term in set().union(*template_counts)
        )
        self._unseen_rarity = 1 + math.log(1 + len(terms))
        self._rarities = {
            term: self._unseen_rarity - math.log(1 + count)
            for term, count in doc_freqs.items()
        }

        self._licences: list[str] = []
        self._postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for licence, template_counts in terms.items():
            for counts in template_counts:
                for term, weight in self._unit_vector(counts).items():
                    self._postings[term].append((len(self._licences), weight))
                self._licences.append(licence)

    def match(self, text_col: Column | str) -> Column:
        """Return a struct column of the detected ``licence`` and its ``similarity``; null for null or unmatched text.

        A licence header can appear anywhere, so the whole text is searched. Every sentence, line, paragraph and run of
        paragraphs containing a licence keyword is scored, as is the full text. The highest similarity wins, with ties
        broken by licence name. "All rights reserved" is returned only if no other licence matches.
        """
        return apply_text_udf(
            self._match_all, "struct<licence: string, similarity: double>", text_col
        )

    def closest(self, passage: str) -> tuple[str | None, float]:
        """Return the licence whose template best matches ``passage``, and the cosine similarity."""
        scores = defaultdict(float)
        for term, weight in self._unit_vector(_count_terms(passage.lower())).items():
            for template_id, template_weight in self._postings.get(term, ()):
                scores[template_id] += weight * template_weight
        best_id = min(
            scores,
            key=lambda template_id: (-round(scores[template_id], 9), template_id),
            default=None,
        )
        return (
            (None, 0.0)
            if best_id is None
            else (self._licences[best_id], round(scores[best_id], 9))
        )

    def _unit_vector(self, counts: Counter) -> dict[str, float]:
        get_idf = self._rarities.get
        weights = {
            term: (1 + math.log(count)) * get_idf(term, self._unseen_rarity)
            for term, count in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def _match_all(self, texts: pa.Array) -> pa.Array:
        cached_closest = cache(self.closest)

        def find_best_match(text: str) -> tuple[str, float] | None:
            matches = [
                match
                for match in map(cached_closest, _iter_passages(text))
                if match[1] >= self._min_similarity
            ]
            return min(
                matches,
                key=lambda match: (
                    match[0] == ALL_RIGHTS_RESERVED,
                    -match[1],
                    match[0],
                ),
                default=None,
            )

        texts = pc.utf8_lower(texts)
        candidates = pc.if_else(
            pc.match_substring_regex(texts, LICENCE_KEYWORDS), texts, None
        )
        return pa.array(
            [text and find_best_match(text) for text in candidates.to_pylist()],
            _MATCH_TYPE,
        )


def _count_terms(text: str) -> Counter:
    words = [
        word.removesuffix(".0")
        for word in _TERM.findall(text.replace("licence", "license"))
    ]
    return Counter([*words, *map(" ".join, pairwise(words))])


def _iter_passages(text: str) -> Iterator[str]:
    """Yield the full text, then each passage that contains a licence keyword.

    A line without words, such as a bare comment marker, ends a paragraph.
    """
    yield text
    blocks = groupby(text.split("\n"), lambda line: bool(_TERM.search(line)))
    paragraphs = ["\n".join(lines) for has_words, lines in blocks if has_words]
    for has_keyword, group in groupby(
        paragraphs, lambda paragraph: bool(_KEYWORD_PATTERN.search(paragraph))
    ):
        if has_keyword:
            yield from (group := list(group))
            yield (header := "\n".join(group))
            for line in filter(_KEYWORD_PATTERN.search, header.split("\n")):
                yield line
                yield from filter(_KEYWORD_PATTERN.search, _SENTENCE_END.split(line))
