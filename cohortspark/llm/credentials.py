"""Detect leaked credentials, including those whose parts look harmless in isolation.

Three base patterns are always reported. The scan also collects weak candidates: user names and
client ids, short or unlabelled secrets, and endpoints. A weak candidate is reported only if an
interval join finds a complementary match nearby in the same scope.

Only built-in Spark functions are used.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.columns import require_columns
from cohortspark.llm.frames import row_key, materialize


@dataclass(frozen=True)
class Rule:
    """A detection pattern with one capture group for the value, which must end the match.

    Matches do not overlap within a rule, and values shorter than ``min_length`` are dropped.
    If ``needs`` is set, only texts containing one of those substrings are searched.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    needs: tuple[str, ...] = ()
    is_weak: bool = True


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_NAME_START = r"(?i)(?<![a-z0-9])"
_VALUE = r"""([^\s"'`,;<>()]+)"""
_HOST = r"([\w.-]*\w(?::[0-9]+)?)"
_BASE64 = "A-Za-z0-9+/"

# A "secret" is explicitly labelled as such; an "opaque" string only looks random.
RULES = (
    Rule(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        needs=(":", "="),
        is_weak=False,
    ),
    Rule("access", "identifier", "(AKIA[A-Z0-9]{16,})", needs=("AKIA",), is_weak=False),
    Rule("hex", "opaque", "([0-9a-f]{24,})", is_weak=False),
    Rule(
        "linked_id",
        "identifier",
        rf"{_NAME_START}(?:user(?:_?name)?|login|uid|(?:client|app|account|key)[_-]?s?id)"
        rf"{_ASSIGNMENT}{_VALUE}",
        min_length=2,
        needs=(":", "="),
    ),
    Rule("linked_id", "identifier", r"\b(ASIA[A-Z0-9]{16})\b", needs=("ASIA",)),
    Rule("linked_id", "identifier", r"://([^\s:/@]++)(?=:[^\s/@]++@)", needs=("://",)),
    Rule(
        "linked_secret",
        "secret",
        rf"{_NAME_START}(?:pass(?:word|wd|phrase)?|pwd?|pin|secret|token|"
        rf"(?:api|access|secret|private|account)[_-]?key){_ASSIGNMENT}{_VALUE}",
        min_length=3,
        needs=(":", "="),
    ),
    Rule("linked_secret", "secret", r"://[^\s:/@]++:([^\s/@]++)(?=@)", needs=("://",)),
    Rule(
        "linked_secret",
        "opaque",
        rf"(?<![{_BASE64}])(?=[{_BASE64}]{{32}})(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])"
        rf"(?=[A-Z0-9+/]*+[a-z])([{_BASE64}]{{32,88}}+(?![{_BASE64}])={{0,2}})",
    ),
    Rule("linked_endpoint", "endpoint", rf"://(?:[^\s/@]++@)?{_HOST}", needs=("://",)),
    Rule(
        "linked_endpoint",
        "endpoint",
        rf"{_NAME_START}(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?![a-z]++://){_HOST}",
        min_length=2,
        needs=(":", "="),
    ),
)

# A blank line or a configuration section header starts a new scope.
_SCOPE_BREAK = Rule("break", "break", r"(\n)(?=[\x20\t\r]*+(?:\n|\[[^\]\n]{1,80}\]))")

# A weak candidate is reported if every role in one of the lists for its own role occurs nearby.
COMPLEMENTARY_ROLES = {
    "identifier": [["secret"], ["opaque"]],
    "secret": [["identifier"], ["endpoint"]],
    "opaque": [["identifier"]],
    "endpoint": [["secret"], ["identifier", "opaque"]],
}

_FINDINGS_SCHEMA = "array<struct<kind string, start long, end long>>"


def find_credentials(
    docs: DataFrame, reach: int = 300, with_labels: bool = False
) -> DataFrame:
    """Return ``doc_id`` and credential ``findings`` for each row of ``docs`` (doc_id, text).

    A finding has a ``kind`` and the value's zero-based ``start`` and exclusive ``end`` offsets in
    code points. Findings are sorted by start, then by order in ``RULES``. Matches are linked if
    they share a scope and are at most ``reach`` characters apart. Weak candidates are dropped if
    they start inside a base finding or at the same offset as an earlier rule's match.

    ``with_labels`` reports the full match for each base finding: ``token = abcdef`` rather than
    just ``abcdef``. Linking still uses the value offsets.

    A null text has no findings. Each row is scanned independently, regardless of its id. Other
    columns are ignored.
    """
    require_columns(docs, ["doc_id", "text"], "The document table")
    if reach < 1:
        raise ValueError(f"reach must be at least 1, got {reach}")
    keyed_df = docs.select(
        row_key().alias("key"), "doc_id", F.col("text").cast("string")
    )
    candidates_df = materialize(_extract_candidates(keyed_df), "credential-parts").frame
    columns = ["key", "start", "rule", "end"]
    base_df = candidates_df.filter("NOT is_weak")
    if with_labels:
        base_df = base_df.withColumn("start", F.col("start") - F.col("label_length"))
    reported_df = base_df.select(columns).union(
        _find_linked_candidates(candidates_df, reach).select(columns)
    )

    def to_finding(candidate: Column) -> Column:
        kind = _get_rule_field("kind", candidate["rule"])
        return F.struct(
            kind.alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
        )

    sorted_matches = F.array_sort(F.collect_list(F.struct(*columns[1:])))
    findings_df = reported_df.groupBy("key").agg(
        F.transform(sorted_matches, to_finding).alias("findings")
    )
    findings = F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA))
    return keyed_df.join(findings_df, "key", "left").select(
        "doc_id", findings.alias("findings")
    )


def _extract_candidates(keyed_df: DataFrame) -> DataFrame:
    """Return one row per base finding or weak candidate, with its role, position and scope."""
    matches = F.concat(
        *[_match_rule(rule_index, rule) for rule_index, rule in enumerate(RULES)]
    )
    # Only find scope breaks in texts with a match. The lambda avoids evaluating the search twice.
    breaks = _match_rule(len(RULES), _SCOPE_BREAK)
    with_breaks = F.transform(
        F.array(matches),
        lambda doc_matches: F.when(
            F.size(doc_matches) > 0, F.concat(doc_matches, breaks)
        ),
    )
    matches_df = (
        keyed_df.select("key", F.inline(with_breaks[0])).repartition("key").distinct()
    )

    rule_window = Window.partitionBy("key", "rule").orderBy("match")
    doc_window = Window.partitionBy("key").orderBy("start", "rule")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_break = F.col("rule") == len(RULES)
    is_weak = F.col("is_weak")
    covered_end = F.max(
        F.when(is_weak, F.col("start") + 1).otherwise(F.col("end"))
    ).over(preceding_window)
    return (
        matches_df.withColumn("end", F.sum("advance").over(rule_window))
        .filter(F.col("length") >= _get_rule_field("min_length"))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumns(
            {"role": _get_rule_field("role"), "is_weak": _get_rule_field("is_weak")}
        )
        .withColumns(
            {"scope": F.count_if(is_break).over(doc_window), "taken_up_to": covered_end}
        )
        .filter(
            ~is_break
            & (~is_weak | (F.col("start") >= F.coalesce("taken_up_to", F.lit(0))))
        )
        .select(
            "key", "scope", "start", "end", "label_length", "rule", "role", "is_weak"
        )
    )


def _match_rule(rule_index: int, rule: Rule) -> Column:
    """Return an array of the rule's matches.

    ``advance`` is the length of a match plus the preceding gap; its running sum is the end offset.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, 1).alias("value"),
    )

    def to_match_struct(segment: Column, match_index: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("rule"),
            match_index.alias("match"),
            (F.length(segment["gap"]) + F.length(segment["whole"])).alias("advance"),
            F.length(segment["value"]).alias("length"),
            (F.length(segment["whole"]) - F.length(segment["value"])).alias(
                "label_length"
            ),
        )

    matches = F.filter(
        F.transform(segments, to_match_struct),
        lambda match: match["length"].isNotNull(),
    )
    passes_prefilter = (
        reduce(or_, map(text.contains, rule.needs)) if rule.needs else F.lit(True)
    )
    return F.when(passes_prefilter & text.rlike(rule.pattern), matches).otherwise(
        F.array()
    )


def _find_linked_candidates(candidates_df: DataFrame, reach: int) -> DataFrame:
    """Return the weak candidates that have complementary matches within ``reach`` characters.

    The interval join uses bins of width ``reach``. Each bin keeps only the minimum start and
    maximum end per role, which is enough to tell whether any of its matches is in range. This keeps
    the join linear rather than quadratic in the number of candidates, even for a credential dump.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / reach), F.floor(end / reach)))

    lower_bound = F.col("start") - reach
    upper_bound = F.col("end") + reach
    bin_bounds_df = (
        candidates_df.withColumn("bin", explode_bins(F.col("start"), F.col("end")))
        .groupBy("key", "scope", "bin", F.col("role").alias("partner"))
        .agg(F.min("start").alias("first_start"), F.max("end").alias("last_end"))
    )
    nearby_roles_df = (
        candidates_df.filter("is_weak")
        .withColumn("bin", explode_bins(lower_bound, upper_bound))
        .join(bin_bounds_df, ["key", "scope", "bin"])
        .filter(
            (F.col("first_start") <= upper_bound) & (F.col("last_end") >= lower_bound)
        )
        .groupBy("key", "start", "end", "rule", "role")
        .agg(F.collect_set("partner").alias("partners"))
    )
    link_conditions = [
        (F.col("role") == role)
        & (F.size(F.array_except(F.lit(required_roles), "partners")) == 0)
        for role, role_sets in COMPLEMENTARY_ROLES.items()
        for required_roles in role_sets
    ]
    return nearby_roles_df.filter(reduce(or_, link_conditions))


def _get_rule_field(field: str, rule_index: Column | None = None) -> Column:
    values = F.lit([getattr(rule, field) for rule in (*RULES, _SCOPE_BREAK)])
    return values[F.col("rule") if rule_index is None else rule_index]
