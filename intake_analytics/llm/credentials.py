"""Detect and redact secrets using fixed rules and formats inferred from examples.

The rules match password and token assignments, access keys and long hexadecimal strings. Their
matches in the corpus also serve as labelled credentials: together with examples of well-known token
formats, they train one automaton per kind. Every long token in the corpus is then a candidate, and
is flagged if it is far more likely under some format than under both a uniform model and a
background model of ordinary tokens. A key seen after ``token =`` therefore helps detect keys of the
same format that appear without that context.
"""

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, inline, lit, row_number, xxhash64

from intake_analytics.llm import automata
from intake_analytics.llm.batches import map_texts
from intake_analytics.llm.findings import FINDINGS_SCHEMA, redact
from intake_analytics.llm.rows import unwrap_rows, wrap_rows

RULE_KINDS = ("assign", "access", "hex")
ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_LENGTH = 12
BARE_RULES = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}

# Candidates are long runs of token characters, excluding trailing dots, plus the plain tokens
# within them. Matching only from the start of a run keeps a long sequence of dots linear in time.
CANDIDATE_TOKEN = re.compile(
    f"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{{{MIN_ASSIGNED_LENGTH - 1},}}[A-Za-z0-9+/_=-]"
)
PLAIN_TOKEN = re.compile(f"[A-Za-z0-9_-]{{{MIN_ASSIGNED_LENGTH},}}")

_BASE62 = string.ascii_letters + string.digits
# Published token formats: the fixed prefix, then the alphabet and length of the random part.
PUBLIC_FORMATS = {
    "aws_session": ("ASIA", string.ascii_uppercase + "234567", 16),
    "github": ("ghp_", _BASE62, 36),
    "gitlab": ("glpat-", _BASE62 + "_-", 20),
    "google": ("AIza", _BASE62 + "_-", 35),
    "npm": ("npm_", _BASE62, 36),
    "stripe": ("sk_live_", _BASE62, 24),
}

MAX_EXAMPLES = 500
MIN_LOG_ODDS = 10.0

Finding = tuple[str, int, int, bool]


class SecretScanner(NamedTuple):
    """Detects secrets with one automaton per kind and a background model of ordinary tokens."""

    formats: dict[str, automata.Automaton]
    ordinary: automata.Automaton
    min_log_odds: float = MIN_LOG_ODDS

    def kind_of(self, candidate: str) -> str | None:
        """Return the most likely kind, or ``None`` if its log odds are below ``min_log_odds``."""
        symbols = automata.encode_symbols(candidate)
        score, kind = max(
            (fmt.log_likelihood(symbols), kind) for kind, fmt in self.formats.items()
        )
        baselines = self.ordinary.log_likelihood(
            symbols
        ), automata.uniform_log_likelihood(symbols)
        return kind if score - max(baselines) >= self.min_log_odds else None

    def scan(self, utf8: bytes) -> list[Finding]:
        """Return all rule findings, plus model findings not contained in another finding."""
        text = utf8.decode(errors="replace")
        tokens = list(CANDIDATE_TOKEN.finditer(text))
        findings = [
            (kind, *match.span(), True)
            for kind, match in _find_rule_matches(text, tokens)
        ]
        for candidate in _iter_candidates(tokens):
            if kind := self.kind_of(candidate[0]):
                findings.append((kind, *candidate.span(), False))
        deduplicated, max_end = [], 0
        for kind, start, end, by_rule in sorted(
            findings, key=lambda finding: finding[1]
        ):
            if by_rule or end > max_end:
                deduplicated.append((kind, start, end, by_rule))
                max_end = max(max_end, end)
        return deduplicated


def learn_formats(
    docs: DataFrame, labelled: DataFrame | None = None, max_examples: int = MAX_EXAMPLES
) -> SecretScanner:
    """Train a scanner on the rule matches in ``docs`` and on examples of public token formats.

    ``labelled`` may add credentials as rows of ``kind`` and ``value``. Each automaton is fitted to
    at most ``max_examples`` distinct values of any length, sampled by hash from all documents. The
    scanner holds character statistics of real secrets, so treat it as sensitive.
    """
    values = docs.select(
        inline(map_texts(_extract_examples, "array<struct<kind:string, value:string>>"))
    )
    if labelled is not None:
        values = values.union(labelled.select("kind", "value").dropna())
    is_valid = col("value").rlike(r"\A[A-Za-z0-9+/_.=-]++\z")
    rank = row_number().over(
        Window.partitionBy("kind").orderBy(xxhash64("value"), "value")
    )
    ranked_values = values.filter(is_valid).distinct().withColumn("draw", rank)

    examples = defaultdict(list, _generate_public_examples(max_examples))
    for kind, value, _ in ranked_values.filter(col("draw") <= max_examples).collect():
        examples[kind].append(value)
    background = automata.infer_background_model(examples.pop(None, []))
    return SecretScanner(
        {
            kind: automata.infer_format(sorted(tokens))
            for kind, tokens in examples.items()
        },
        background,
    )


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start``, ``end`` and ``by_rule``.

    Findings are ordered by start, then as in ``RULE_KINDS``, and may overlap. A text without any
    gets an empty array. If no ``scanner`` is given, one is trained on the documents first.
    """
    return docs.withColumn("secrets", _detect_secrets(docs, scanner))


def redact_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Replace each secret in ``text`` with ``[SECRET]``. Rows without secrets are unchanged."""
    rows = wrap_rows(docs, _detect_secrets(docs, scanner).alias("secrets"))
    redacted_text = redact(col("row.text"), col("secrets"), lambda _: lit("[SECRET]"))
    return unwrap_rows(
        rows.withColumn("row", col("row").withField("text", redacted_text))
    )


def _detect_secrets(docs: DataFrame, scanner: SecretScanner | None) -> Column:
    return map_texts((scanner or learn_formats(docs)).scan, FINDINGS_SCHEMA)


def _find_rule_matches(
    text: str, tokens: list[re.Match]
) -> Iterator[tuple[str, re.Match]]:
    if "=" in text or ":" in text:
        for match in ASSIGNMENT.finditer(text):
            if len(match[1]) >= MIN_ASSIGNED_LENGTH:
                yield "assign", match
    for kind, rule in BARE_RULES.items():
        for token in tokens:
            yield from ((kind, match) for match in rule.finditer(text, *token.span()))


def _iter_candidates(tokens: list[re.Match]) -> Iterator[re.Match]:
    for token in tokens:
        yield token
        subtokens = PLAIN_TOKEN.finditer(token.string, *token.span())
        yield from (
            subtoken for subtoken in subtokens if subtoken.span() != token.span()
        )


def _extract_examples(utf8: bytes) -> list[tuple[str | None, str]]:
    """Return ``(kind, value)`` per rule match, or ``(None, value)`` per candidate if none match."""
    text = utf8.decode(errors="replace")
    tokens = list(CANDIDATE_TOKEN.finditer(text))
    labelled = [
        (kind, match[match.lastindex or 0])
        for kind, match in _find_rule_matches(text, tokens)
    ]
    return labelled or [(None, candidate[0]) for candidate in _iter_candidates(tokens)]


def _generate_public_examples(count: int) -> dict[str, list[str]]:
    rng = random.Random(0)
    return {
        kind: [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]
        for kind, (prefix, alphabet, length) in PUBLIC_FORMATS.items()
    }
