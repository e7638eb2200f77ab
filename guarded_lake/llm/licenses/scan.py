"""Detect license notices using conditional compression.

The text around each prefilter keyword is split into candidate blocks. Each block is compressed with each template
as a raw zstandard dictionary, and templates are ranked by bytes saved relative to their size. Compression tolerates
rewording but can't distinguish version 2 from version 3, so templates are then verified in rank order by word-level
alignment. A template is skipped only if the block lacks one of its essential phrases, since it could never match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_join, array_sort, lit, nullif
from pyspark.sql.pandas.types import from_arrow_type

from guarded_lake.llm.batches import map_texts
from guarded_lake.llm.corpus import read_documents
from guarded_lake.llm.licenses.notices import (
    PREFILTER_PATTERN,
    STANDARD_TEMPLATES,
    LicenseTemplate,
)
from guarded_lake.llm.licenses.wording import (
    WORD_PATTERN,
    Alignment,
    find_alignments,
    normalise_word,
    normalise_words,
)

MIN_SIMILARITY = 0.8

_COMPRESSION_LEVEL = 6
_NEGATIONS = frozenset(["no", "not", "never", "neither", "nor"])
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "saved_bytes": pa.int32(),
            "similarity": pa.float64(),
            "missing": pa.list_(pa.string()),
            "added": pa.list_(pa.string()),
        }
    )
)


class _CompiledTemplate:
    """A template preprocessed for dictionary compression and match verification."""

    def __init__(self, template: LicenseTemplate, min_similarity: float):
        self.license = template.license
        self.words = normalise_words(template.wording)
        self._essential = [
            _join_and_pad(normalise_words(phrase)) for phrase in template.essential
        ]
        self._max_edits = round((1 - min_similarity) * len(self.words), 6)
        template_bytes = _join_and_pad(self.words).encode()
        self.size = len(template_bytes)
        dictionary = zstandard.ZstdCompressionDict(
            template_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary
        ).compress

    def has_essentials_in(self, padded_text: str) -> bool:
        return all(phrase in padded_text for phrase in self._essential)

    def confirm(self, words: list[str], open_ended: bool = False) -> Alignment | None:
        """Return the best alignment containing all essential phrases. If `open_ended`, skip one that may be truncated."""
        for match in find_alignments(self.words, words, self._max_edits):
            if self.has_essentials_in(_join_and_pad(words[match.start : match.end])):
                return (
                    self.confirm(words[: match.start])
                    if open_ended and match.end == len(words)
                    else match
                )
        return None


class LicenseScanner:
    """Per-task scanner that matches texts against compiled license templates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        prefilter: str,
        min_similarity: float,
    ):
        self._cues = re.compile(prefilter, re.IGNORECASE)
        self._probes = [
            _CompiledTemplate(template, min_similarity) for template in templates
        ]
        self._compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compress
        self._longest = 2 * max(len(template.words) for template in self._probes)

    def scan_all(self, texts: pa.Array) -> pa.Array:
        has_keyword = pc.match_substring_regex(
            texts, self._cues.pattern, ignore_case=True
        ).to_pylist()
        return pa.array(
            [
                self.scan(texts[row].as_py()) if matched else []
                for row, matched in enumerate(has_keyword)
            ],
            _FINDINGS_TYPE,
        )

    def scan(self, text: str) -> list[dict]:
        """Return the notices in `text` ordered by position. Where matches overlap, keep the most similar one."""
        tokens = list(WORD_PATTERN.finditer(text))
        words = [normalise_word(token[0]) for token in tokens]
        findings = []
        for block_start, block_end in self._blocks(words):
            while best := self._best_match(
                words[block_start:block_end], open_ended=block_end < len(words)
            ):
                template, saved_bytes, match = best
                start = block_start + match.start
                end = block_start + match.end
                if _NEGATIONS.isdisjoint(
                    [*words[max(start - 1, 0) : start], *match.added]
                ):
                    findings.append(
                        {
                            "license": template.license,
                            "start": tokens[start].start(),
                            "end": tokens[end - 1].end(),
                            "saved_bytes": saved_bytes,
                            "similarity": 1 - match.edits / len(template.words),
                            "missing": match.missing,
                            "added": [word for word in match.added if word],
                        }
                    )
                words[start:end] = [""] * (end - start)
        return sorted(findings, key=lambda finding: finding["start"])

    def _blocks(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield word ranges so that each keyword falls in one wide enough to contain any notice around it."""
        covered_until = -1
        for position, word in enumerate(words):
            if position > covered_until and self._cues.search(word):
                covered_until = position + self._longest // 2
                yield max(position - self._longest, 0), covered_until + self._longest

    def _best_match(
        self, words: list[str], open_ended: bool
    ) -> tuple[_CompiledTemplate, int, Alignment] | None:
        """Return the best verified match. A match that the block boundary may truncate is deferred to the next block."""
        block = _join_and_pad(words)
        if not self._cues.search(block):
            return None
        block_bytes = block.encode()
        baseline_size = len(self._compress(block_bytes))
        savings = [
            (template, baseline_size - len(template.compress(block_bytes)))
            for template in self._probes
        ]
        ranked = sorted(savings, key=lambda entry: -entry[1] / entry[0].size)
        candidates = [
            (template, saved)
            for template, saved in ranked
            if template.has_essentials_in(block)
        ]
        matches = [
            (template, saved, match)
            for template, saved in candidates
            if (match := template.confirm(words, open_ended))
        ]
        return min(
            matches,
            key=lambda entry: (entry[2].edits / len(entry[0].words), -entry[1]),
            default=None,
        )


def find_license_notices(
    text: Column | str,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    prefilter: str = PREFILTER_PATTERN,
    min_similarity: float = MIN_SIMILARITY,
) -> Column:
    """Return an array of the license notices in a text of any length. Null or empty text has no findings.

    Each finding has the `license`, zero-based `start` and `end` character offsets, the template's `saved_bytes`, the
    word-level `similarity`, and the `missing` and `added` words. Negated notices are ignored. Ties in similarity are
    broken by compression savings, then by template order. `prefilter` must match within a single word, and must
    match an essential phrase of every template, since any other word may differ in the text.
    """
    if not templates or not all(
        _matches_prefilter(template, prefilter) for template in templates
    ):
        raise ValueError(
            "give at least one template, and a cue word in an essential phrase of each"
        )
    result_type = from_arrow_type(_FINDINGS_TYPE).simpleString()
    return map_texts(
        text,
        lambda: LicenseScanner(templates, prefilter, min_similarity).scan_all,
        result_type,
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    prefilter: str = PREFILTER_PATTERN,
) -> DataFrame:
    """Add `findings` and `licenses` (the distinct licenses, comma-separated, or null if none) to every row.

    Existing columns with those names are overwritten. Rows are scanned independently, so there is no shuffle.
    """
    license_names = array_join(array_sort(array_distinct("findings.license")), ",")
    with_findings = docs.withColumn(
        "findings", find_license_notices("text", templates, prefilter)
    )
    return with_findings.withColumn("licenses", nullif(license_names, lit("")))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licenses, with each notice's offsets and template differences as JSON."""
    scanned = scan_licenses(read_documents(spark, sf_dir))
    return scanned.selectExpr(
        "doc_id",
        "licenses",
        "size(findings) AS n_notices",
        "to_json(findings) AS notices",
    )


def _matches_prefilter(template: LicenseTemplate, prefilter: str) -> bool:
    return any(
        re.search(prefilter, word, re.IGNORECASE)
        for phrase in template.essential
        for word in normalise_words(phrase)
    )


def _join_and_pad(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "
