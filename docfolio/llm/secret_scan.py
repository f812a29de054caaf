"""Secret detection using regex patterns and a compression-based novelty score.

A string next to a keyword such as "key" may be a credential, or just an identifier, path or placeholder. These false
positives consist of common programming words or words from the surrounding text. With both in its dictionary,
Zstandard compresses each such word to a few bytes, while a random credential stays at its full length.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from docfolio.llm.frames import with_block_results

# Maps each kind to its regex and minimum value length. This order breaks ties between spans with the same start.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
NOVEL = "novel"
KINDS = (*PATTERNS, NOVEL)

# Keywords that indicate a credential, and token prefixes used by well-known services.
SENSITIVE_WORDS = "auth|bearer|cookie|credential|key|pass|private|pwd|salt|secret|session|signature|token"
SERVICE_PREFIXES = "gh[opsur]_|github_pat_|glpat-|hf_|npm_|[rs]k_live_|[rs]k_test_|sk-|xox[abprs]-|AIza|eyJ"

# A string is a candidate if it is assigned to a sensitive name, follows a sensitive keyword and contains a digit,
# is the password in a URL, or starts with a service prefix. "author" does not count as a sensitive name.
CONTEXTS = (
    rf"""(?i:{SENSITIVE_WORDS})(?!or(?!i[sz]))[\w.-]{{0,24}}["'\]]{{0,2}}[ \t]*(?::=|=>|[:=])[ \t]*["'`]?""",
    rf"""(?i:{SENSITIVE_WORDS}|basic)(?: is)?[ \t]+["'`]?(?=[A-Za-z+/_.=-]{{0,64}}\d)""",
    r"://[^\s:/@]{1,64}:(?=[^\s/@]{1,256}@)",
    rf"\b(?={SERVICE_PREFIXES})",
)
CANDIDATE_PATTERN = (
    rf"(?:{'|'.join(CONTEXTS)})(?P<value>[\w+/=-][\w+/.=~!#$%^*-]{{10,}}[\w+/=-])"
)

# Texts that do not match this pattern cannot contain a finding.
PREFILTER_PATTERN = (
    rf"(?i:{SENSITIVE_WORDS}|basic)|{SERVICE_PREFIXES}|://|AKIA|[0-9a-f]{{24}}"
)

# Words commonly found in source code identifiers, paths and placeholders.
IDENTIFIERS = """
    0123456789 1234567890 abcdefghijklmnopqrstuvwxyz qwertyuiop access account address admin algorithm application
    argument attribute authentication authorization backend base64 basic bearer bucket buffer builder cache callback
    certificate change channel class client cloud config configuration connection constant content context controller
    cookie create credentials current custom database decode decrypt default delete development digest directory domain
    dummy email empty encode encryption endpoint environ environment error example expired external factory false fetch
    field file filter format from function generate generator global group handler hash header helper here hidden host
    identifier identity import index input insert instance interface internal item json keyring keystore label license
    load local login lookup manager master metadata method model module name network none null number oauth object
    option output parameter parse passphrase password path payload placeholder primary private process production
    profile project property provider public query random read record redacted reference refresh registry remote replace
    repository request required reset resolve resource response sample schema secret secure security server service
    session settings shared signature signing source storage store string system table temporary test this token true
    type undefined unique update user username util validate value variable vault verify version with your
""".split()

# Minimum compressed bytes per character for a candidate to be reported.
MIN_NOVELTY = 0.9

# Number of characters on each side of a candidate to include in the compression dictionary.
CONTEXT_CHARACTERS = 2_048

# Maximum chunk size. Zstandard entropy-codes longer inputs, which would shrink random hex as much as known words.
PIECE_BYTES = 48

PLACEHOLDER = "[SECRET]"
FINDINGS_SCHEMA = "secrets array<struct<kind string, start long, end long, value_start long, novelty double>>"


class SecretSpan(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    novelty: float | None


def scan_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = IDENTIFIERS,
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Add a ``secrets`` column with each text's findings, sorted by start offset and then by ``KINDS`` order.

    Each finding has a ``kind`` and an end-exclusive span in code points. The secret value begins at ``value_start``,
    after any name it is assigned to. Matches of ``PATTERNS`` are always reported. Other strings in a sensitive
    context are reported as ``novel``, with their ``novelty`` score, if that score is at least ``min_novelty``.

    Null or empty texts get an empty list. Long texts are not truncated. Rows are scanned independently, so null ids
    and duplicate rows pass through, and empty input gives empty output. An existing ``secrets`` column is overwritten
    and all other columns are preserved.
    """
    return with_block_results(
        docs, "text", partial(_scan_block, identifiers, min_novelty), FINDINGS_SCHEMA
    )


def redact_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = IDENTIFIERS,
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Replace each secret that ``scan_secrets`` detects with ``[SECRET]``, preserving all rows and columns.

    Overlapping secrets share one placeholder. Null texts and texts without findings are unchanged.
    """
    return with_block_results(
        docs, "text", partial(_redact_block, identifiers, min_novelty), "text string"
    )


def compute_novelty(
    candidate: str, context: str, identifiers: Sequence[str] = IDENTIFIERS
) -> float:
    """Return the candidate's compressed bytes per character, using ``identifiers`` and ``context`` as the dictionary.

    Occurrences of the candidate are removed from the context so that a repeated credential is still detected.
    Both dictionary and candidate are lowercased and stripped of separators so that words match in any naming style.
    """
    dict_content = _normalize_text(
        "".join(identifiers) + context.replace(candidate, "")
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=14,
        hash_log=12,
        chain_log=12,
        search_log=6,
        min_match=4,
    )
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress

    # Pad with dictionary content so the block is always compressed and its fixed overhead cancels against the baseline.
    padding = dict_content[:PIECE_BYTES]
    normalized = _normalize_text(candidate)
    num_chunks = -(-len(normalized) // PIECE_BYTES)
    chunk_bounds = pairwise(
        len(normalized) * i // max(num_chunks, 1) for i in range(num_chunks + 1)
    )
    compressed_size = sum(
        len(compress(padding + normalized[start:end] + padding))
        for start, end in chunk_bounds
    )
    return max(
        compressed_size
        - num_chunks * len(compress(padding + b"\0" + padding))
        + num_chunks,
        0,
    ) / max(len(normalized), 1)


def _normalize_text(text: str) -> bytes:
    return text.encode().lower().translate(None, b"_-./ ")


def _extract_context(text: str, start: int, end: int) -> str:
    """Return the text around a candidate, extended if a boundary would split another occurrence of it.

    Only complete occurrences can be removed from the context, and the candidate would compress against a partial one.
    """
    candidate = text[start:end]
    margin = end - start - 1
    left = max(start - CONTEXT_CHARACTERS, 0)
    right = end + CONTEXT_CHARACTERS
    if (match_start := text.find(candidate, max(left - margin, 0), left + margin)) >= 0:
        left = match_start
    if (match_start := text.rfind(candidate, right - margin, right + margin)) >= 0:
        right = match_start + len(candidate)
    return text[left:right]


def _find_secret_spans(
    text: str, identifiers: Sequence[str], min_novelty: float
) -> list[SecretSpan]:
    spans = [
        SecretSpan(kind, *match.span(), match.start("value"), None)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match["value"]) >= min_length
    ]
    reported_ranges = {(span.value_start, span.end) for span in spans}
    for match in re.finditer(CANDIDATE_PATTERN, text, re.ASCII):
        start, end = match.span("value")
        if (start, end) not in reported_ranges:
            if (
                novelty := compute_novelty(
                    match["value"], _extract_context(text, start, end), identifiers
                )
            ) >= min_novelty:
                spans.append(SecretSpan(NOVEL, start, end, start, novelty))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _scan_texts(
    identifiers: Sequence[str], min_novelty: float, column: pa.Array
) -> Iterator[tuple[str, list[SecretSpan]]]:
    for text, needs_scan in zip(
        column.to_pylist(),
        pc.match_substring_regex(column, PREFILTER_PATTERN).to_pylist(),
    ):
        yield text, (
            _find_secret_spans(text, identifiers, min_novelty) if needs_scan else []
        )


def _scan_block(
    identifiers: Sequence[str], min_novelty: float, column: pa.Array
) -> list[tuple]:
    return [(spans,) for _, spans in _scan_texts(identifiers, min_novelty, column)]


def _redact_block(
    identifiers: Sequence[str], min_novelty: float, column: pa.Array
) -> list[tuple]:
    return [
        (_redact_spans(text, spans) if spans else text,)
        for text, spans in _scan_texts(identifiers, min_novelty, column)
    ]


def _redact_spans(text: str, spans: list[SecretSpan]) -> str:
    segments, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*segments, text[cursor:]])
