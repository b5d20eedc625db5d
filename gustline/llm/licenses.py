"""Detect license statements using conditional compression.

License keywords identify candidate blocks. Each block is compressed once without a dictionary and once with each
template as a raw Zstandard dictionary. If the block contains a template, that dictionary saves about as many bytes
as it does on the template itself. The templates with the highest compression gain are then verified with a
word-level diff, which distinguishes the many licenses that differ by a single word or number.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache, partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from gustline.llm.license_templates import TEMPLATES, LicenseTemplate
from gustline.llm.tasks import Columns, with_text_fields

# Every template must contain at least one of these keywords.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "unencumbered",
    "commons",
    "cc",
)

# Minimum compression gain to run the word-level diff, as a fraction of the template's gain on its own text.
MIN_COMPRESSION_GAIN = 0.25
# Maximum fraction of a template's words that may differ. Words that change a license's meaning must match exactly.
MAX_DIFFERENCE = 0.1
_SIGNIFICANT_WORDS = frozenset(
    "not no non never neither nor without except only lesser library affero "
    "commercial noncommercial noderivatives sharealike nc nd sa".split()
)
# A match is discarded if either of the two preceding words is one of these negations.
_NEGATIONS = frozenset(["not", "never", "longer"])

_KEYWORD_PATTERN = re.compile(rf"(?i)\b(?:{'|'.join(LICENSE_KEYWORDS)})")
_WORD_PATTERN = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")

# To allow for punctuation, comment markers and indentation, the context size is at least this multiple of the
# template length, and at least _MIN_CONTEXT_SIZE.
_WINDOW_FACTOR = 2
_MIN_CONTEXT_SIZE = 128

# These settings store unmatched bytes as raw literals. Entropy coding would obscure the gain from a short template.
_COMPRESSION_PARAMS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_FAST,
    target_length=1,
    min_match=7,
    window_log=16,
    hash_log=12,
)
# Zstandard does not search for matches in the last bytes of its input or dictionary, so both are padded.
_PADDING = 8


class LicenseFinding(NamedTuple):
    """A verified license match with its span, compression gain in bytes, and differences from the template."""

    start: int
    end: int
    license: str
    saved_bytes: int
    differences: list[tuple[str, str]]


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens")


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    return len(compressor.compress(data + b"\n" * _PADDING))


def _iter_candidate_blocks(
    text: str, keyword_offsets: list[int], context_size: int
) -> Iterator[list[re.Match]]:
    """Yield bounded-length blocks of words. The text within `context_size` of any keyword fits in a single block."""
    for _, group in groupby(keyword_offsets, lambda offset: offset // context_size):
        offsets = list(group)
        start, end = offsets[0] - context_size, offsets[-1] + context_size
        # Drop words at the block boundaries, since they may be truncated.
        words = _WORD_PATTERN.finditer(text, max(start, 0), end)
        yield [word for word in words if start < word.start() and word.end() < end]


class _CompiledTemplate:
    """A tokenized template with its dictionary compressor."""

    def __init__(
        self, template: LicenseTemplate, baseline_compressor: zstandard.ZstdCompressor
    ):
        if not _KEYWORD_PATTERN.search(template.text):
            raise ValueError(
                f"the template for {template.license} has none of the cue words {LICENSE_KEYWORDS}"
            )
        self.license = template.license
        self.words = [
            _normalize_word(word) for word in _WORD_PATTERN.findall(template.text)
        ]
        data = _encode_words(self.words)
        dictionary = zstandard.ZstdCompressionDict(
            data + bytes(_PADDING), zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=_COMPRESSION_PARAMS
        )
        self.own_saving = max(
            _compressed_size(baseline_compressor, data)
            - _compressed_size(self.compressor, data),
            1,
        )
        # Round the context size up to a power of two so that templates of similar length share candidate blocks.
        self.reach = max(
            2 ** (_WINDOW_FACTOR * len(data)).bit_length(), _MIN_CONTEXT_SIZE
        )
        self.allowance = int(MAX_DIFFERENCE * len(self.words))

    def occurrences(
        self, words: list[str]
    ) -> Iterator[tuple[int, int, int, list[tuple[str, str]]]]:
        """Yield (score, start index, end index, differences) for each fuzzy match of the template in `words`."""
        # Pigeonhole principle: with at most `allowance` edits, one of `allowance + 1` segments must match exactly.
        size = len(self.words) // (self.allowance + 1)
        segments = {
            start: self.words[start : start + size]
            for start in range(0, size * (self.allowance + 1), size)
        }
        candidate_starts = {
            index - start
            for start, segment in segments.items()
            for index, word in enumerate(words)
            if word == segment[0] and words[index : index + size] == segment
        }
        for candidate_start in sorted(candidate_starts):
            offset = max(candidate_start - self.allowance, 0)
            if alignment := self._confirm(
                words[offset : candidate_start + len(self.words) + self.allowance]
            ):
                n_edits, start, end, differences = alignment
                if not _NEGATIONS.intersection(
                    words[max(offset + start - 2, 0) : offset + start]
                ):
                    yield len(
                        self.words
                    ) - 2 * n_edits, offset + start, offset + end, differences

    def _confirm(
        self, words: list[str]
    ) -> tuple[int, int, int, list[tuple[str, str]]] | None:
        opcodes = SequenceMatcher(None, self.words, words, autojunk=False).get_opcodes()
        equal_opcodes = [opcode for opcode in opcodes if opcode[0] == "equal"]
        start = equal_opcodes[0][3]
        end = equal_opcodes[-1][4]
        n_edits, differences = 0, []
        for tag, template_start, template_end, text_start, text_end in opcodes:
            expected = self.words[template_start:template_end]
            found = words[max(text_start, start) : min(text_end, end)]
            if tag == "equal" or not (expected or found):
                continue
            is_version = any(
                self._is_version(index) for index in range(template_start, template_end)
            )
            if is_version or _SIGNIFICANT_WORDS.intersection(expected + found):
                return None
            n_edits += max(len(expected), len(found))
            differences.append((" ".join(expected), " ".join(found)))
        return (n_edits, start, end, differences) if n_edits <= self.allowance else None

    def _is_version(self, index: int) -> bool:
        word = self.words[index]
        return word[0].isdigit() and (
            "." in word or self.words[index - 1] in ("version", "bsd")
        )


class _LicenseScanner:
    """Matches a set of license templates against one text at a time."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self._plain = zstandard.ZstdCompressor(compression_params=_COMPRESSION_PARAMS)
        self._by_reach = defaultdict(list)
        for compiled in (
            _CompiledTemplate(template, self._plain) for template in templates
        ):
            self._by_reach[compiled.reach].append(compiled)

    def scan(self, text: str) -> list[LicenseFinding]:
        """Return findings in text order. Overlaps favor the longer, closer match, then the higher compression gain."""
        keyword_offsets = [
            keyword.start() for keyword in _KEYWORD_PATTERN.finditer(text)
        ]
        scored_findings = [
            entry
            for context_size, templates in self._by_reach.items()
            for block in _iter_candidate_blocks(text, keyword_offsets, context_size)
            for entry in self._scan_block(block, templates)
        ]
        coverage_mask, selected = bytearray(len(text)), []
        for _, finding in sorted(
            scored_findings,
            key=lambda entry: (-entry[0], -entry[1].saved_bytes, entry[1]),
        ):
            if 1 not in coverage_mask[finding.start : finding.end]:
                coverage_mask[finding.start : finding.end] = b"\x01" * (
                    finding.end - finding.start
                )
                selected.append(finding)
        return sorted(selected)

    def _scan_block(
        self, block: list[re.Match], templates: list[_CompiledTemplate]
    ) -> Iterator[tuple[int, LicenseFinding]]:
        words = [_normalize_word(word[0]) for word in block]
        data = _encode_words(words)
        baseline_size = _compressed_size(self._plain, data)
        gains = [
            (baseline_size - _compressed_size(template.compressor, data), template)
            for template in templates
        ]
        for gain, template in sorted(
            gains, key=lambda entry: -entry[0] / entry[1].own_saving
        ):
            if gain < MIN_COMPRESSION_GAIN * template.own_saving:
                return
            for score, start, end, differences in template.occurrences(words):
                yield score, LicenseFinding(
                    block[start].start(),
                    block[end - 1].end(),
                    template.license,
                    gain,
                    differences,
                )


@lru_cache(maxsize=1)
def _get_scanner(templates: tuple[LicenseTemplate, ...]) -> _LicenseScanner:
    return _LicenseScanner(templates)


def _scan_texts(texts: pa.Array, templates: tuple[LicenseTemplate, ...]) -> Columns:
    scan = _get_scanner(templates).scan
    has_keyword = pc.match_substring_regex(texts, _KEYWORD_PATTERN.pattern).to_pylist()
    return [
        [
            scan(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, has_keyword, strict=True)
        ]
    ]


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Detect license statements anywhere in `text` and add `findings` and `licenses` columns, without a shuffle.

    `findings` lists matches in text order, each with `start` and `end` offsets in code points, `license`,
    `saved_bytes`, and `differences` from the template as `expected` and `found` words. `licenses` holds the sorted,
    distinct identifiers. Text that differs from a template in a version, negation or restriction does not match it.

    Null or empty texts have no findings. Each row, including duplicates, is scanned independently and without
    truncation. Ties between templates are broken by license identifier. Existing columns are preserved unless an
    output column has the same name. Empty input produces empty output.

    Raises `ValueError` if a template contains none of the `LICENSE_KEYWORDS`.
    """
    templates = tuple(templates)
    _get_scanner(templates)
    ddl = (
        "findings array<struct<start: bigint, end: bigint, license: string, saved_bytes: bigint, "
        "differences: array<struct<expected: string, found: string>>>>"
    )
    scanned = with_text_fields(docs, partial(_scan_texts, templates=templates), ddl)
    return scanned.withColumn(
        "licenses", sort_array(array_distinct("findings.license"))
    )
