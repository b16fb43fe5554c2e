"""Detect and redact credentials in a corpus using only built-in Spark functions.

Each rule's regex is converted to a trigram query that looks up candidate documents in an index.
The regex then runs only on those candidates. A rule with no required trigrams scans every document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.functions.arrays import bind
from moodtape.llm import trigram_index
from moodtape.llm.corpus import broadcast_if_small, flatten_doc_struct
from moodtape.sources import scratch


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as leftmost non-overlapping matches of a Java regex.

    The pattern must not produce empty matches. Capture group `value_group` holds the secret value
    and must end where the match ends. A match whose value is shorter than `min_value` is dropped,
    and its text isn't searched again.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_value: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_value=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the published formats of some common tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s:/@]++)(?=@)", value_group=1),
)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in O(log n) doubling passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        shifted = F.concat(
            F.array_repeat(F.lit(0), F.pow(2, exponent).cast("int")), acc
        )
        return F.zip_with(acc, F.slice(shifted, 1, F.size(acc)), combine)

    return bind(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1))), array, scan_step
        ),
    )


def _find_rule_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's match spans. End offsets are cumulative sums of gap and match lengths."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def build_spans(match_lengths: Column) -> Column:
        gaps = F.slice(
            get_lengths(F.split(text, rule.pattern)), 1, F.size(match_lengths)
        )
        ends = _prefix_scan(
            F.zip_with(gaps, match_lengths, lambda a, b: a + b), lambda a, b: a + b
        )
        value_lengths = get_lengths(
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.value_group)
        )
        value_offsets = F.zip_with(
            ends, value_lengths, lambda end, n: F.array(end, end - n)
        )
        return F.zip_with(
            value_offsets,
            match_lengths,
            lambda offsets, length: F.struct(
                (offsets[0] - length).alias("start"),
                F.lit(rule_id).alias("rule"),
                offsets[0].alias("end"),
                offsets[1].alias("value_start"),
                F.lit(rule.kind).alias("kind"),
            ),
        )

    spans = bind(
        get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), 0)),
        lambda match_lengths: F.when(
            F.size(match_lengths) > 0, build_spans(match_lengths)
        ),
    )
    return F.filter(
        spans, lambda span: span["end"] - span["value_start"] >= rule.min_value
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a `secrets` column of match spans, sorted by start offset and then by rule.

    Each span has `start`, `end` (exclusive) and `value_start` offsets in code points, its `kind`,
    and the position of its `rule` in `rules`. Spans of different kinds may overlap. Null and empty
    texts have no spans, and rows are scanned independently. Pass `index` to reuse a materialized
    index of all trigrams. Each text is processed in full and uses a few times its size in memory.
    """
    all_queries = enumerate(trigram_index.trigram_query(rule.pattern) for rule in rules)
    queries = {
        rule_id: query
        for rule_id, query in all_queries
        if query != trigram_index.MATCH_ALL
    }
    df = docs.select(
        F.struct("*").alias("doc"), trigram_index.document_key().alias("key")
    )
    if queries:
        if index is None:
            query_trigrams = set().union(
                *(query.trigrams() for query in queries.values())
            )
            index = trigram_index.build_index(docs, query_trigrams)
        candidates = scratch.store(trigram_index.find_candidates(index, queries))
        df = df.join(broadcast_if_small(candidates), "key", "left")
    spans_per_rule = []
    for rule_id, rule in enumerate(rules):
        spans = _find_rule_spans(F.col("doc.text"), rule, rule_id)
        if rule_id in queries:
            spans = F.when(F.array_contains("satisfied", rule_id), spans)
        spans_per_rule.append(F.coalesce(spans, F.array()))
    return flatten_doc_struct(df, {"secrets": F.sort_array(F.concat(*spans_per_rule))})


def _redact_text(text: Column, secrets: Column, placeholder: str) -> Column:
    def replace_spans(chars: Column, value_spans: Column) -> Column:
        # Gap i runs from the maximum end offset of the preceding spans to the start of span i.
        starts = F.array_prepend(
            _prefix_scan(value_spans["end"], lambda a, b: F.greatest(a, b)), 0
        )
        ends = F.array_append(value_spans["value_start"], F.size(chars))
        gaps = F.zip_with(
            starts,
            ends,
            lambda a, b: F.when(a <= b, F.array_join(F.slice(chars, a + 1, b - a), "")),
        )
        return F.array_join(gaps, placeholder)

    value_spans = F.transform(
        secrets,
        lambda s: F.struct(
            s["value_start"].alias("value_start"), s["end"].alias("end")
        ),
    )
    return bind(
        F.split(text, ""),
        lambda chars: bind(
            F.sort_array(value_spans), lambda spans: replace_spans(chars, spans)
        ),
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "<SECRET>",
) -> DataFrame:
    """Replace each secret value in `text` with `placeholder`, merging overlapping values.

    All rows and other columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("original"))
    redacted = _redact_text(F.col("text"), F.col("secrets"), placeholder)
    text = F.when(F.size("secrets") > 0, redacted).otherwise(F.col("text"))
    scanned = find_secrets(wrapped, rules)
    return scanned.select(
        F.col("original").withField("text", text).alias("doc")
    ).select("doc.*")
