"""Run a user-supplied SQL query or script against named tables."""

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortspark.functions.columns import deduplicate_column_names
from cohortspark.sources.files import FileSystemClient

# Analysts use ANSI double-quoted identifiers such as "#user_id". By default Spark would
# silently parse these as string literals.
_ANSI_QUOTING_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}

_TOKEN = re.compile(
    r"""(?P<blank>\s+|--[^\n]*) | (?P<comment>/\*) | (?P<end>;)
        | [rR]'[^']*' | '(?:[^'\\]|\\.)*' | "[^"]*" | `[^`]*` | \w+ | .""",
    re.VERBOSE | re.DOTALL,
)
_COMMENT_BRACKET = re.compile(r"/\*|\*/")
_BLOCK_START = re.compile(
    r"(?:\w+\s*:\s*)?BEGIN\b(?:\s+NOT\s+ATOMIC\b)?", re.IGNORECASE
)
_BLOCK_END = re.compile(r"END(?:\s+\w+)?", re.IGNORECASE)
_CONTROL_FLOW = re.compile(
    r"(?:\w+\s*:\s*)?(?:BEGIN|IF|CASE|WHILE|REPEAT|LOOP|FOR|LEAVE|END"
    r"|DECLARE\s+\w+\s+(?:HANDLER|CONDITION))\b",
    re.IGNORECASE,
)


def resolve_sql(
    spark: SparkSession,
    text: str | None,
    file: str | None,
    default_file: str | None = None,
) -> str:
    """Return the SQL to run: ``text`` if non-empty, otherwise the contents of the UTF-8 ``file``.

    ``default_file`` is used only if both are ``None``, not if they are empty strings.
    """
    if text is None and file is None:
        file = default_file
    sql = text or (FileSystemClient(spark).read_text(file) if file else None)
    if not sql:
        raise ValueError(
            "No SQL found: give a query as text or name a file that holds one"
        )
    return sql


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, dropping empty statements."""
    statements = []
    start, end, position = None, 0, 0
    while token := _TOKEN.match(script, position):
        position = token.end()
        if token.lastgroup == "comment":
            position = _find_comment_end(script, token.start())
        elif token.lastgroup is None:
            start = token.start() if start is None else start
            end = position
        elif token.lastgroup == "end" and start is not None:
            statements.append(script[start:end])
            start = None
    return statements if start is None else [*statements, script[start:end]]


def run_sql(
    spark: SparkSession,
    script: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run one or more statements in order and return the last result as a lazy DataFrame.

    ``tables`` are registered as temp views and ``parameters`` are bound to ``:name`` markers. The
    script runs in an isolated session, so the views, variables and settings it defines are visible
    only to its later statements. The first failing statement raises. Duplicate column names are
    numbered.

    Statements are submitted individually, because Spark's ``BEGIN ... END`` blocks collect every
    result in driver memory. Plain blocks are therefore unwrapped, and only blocks with control
    flow are submitted as a whole.
    """
    statements = _assemble_blocks(split_statements(script))
    if not statements:
        raise ValueError("No SQL found: the text holds no statement")

    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **_ANSI_QUOTING_SETTINGS}.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    words = {word.lower() for word in re.findall(r"\w+", script)}
    # These keywords can reference tables whose names do not appear literally in the script.
    needs_all_tables = not words.isdisjoint({"identifier", "execute", "show"})
    for name, table in tables.items():
        if needs_all_tables or name.lower() in script.lower():
            _rebind_to_session(table, session).createTempView(name)

    for statement in statements:
        result = session.sql(statement, args=dict(parameters or {}))
    return _rebind_to_session(
        result.toDF(*deduplicate_column_names(result.columns)), spark
    )


def _assemble_blocks(fragments: list[str]) -> list[str]:
    """Unwrap plain ``BEGIN ... END`` blocks and rejoin those with control flow as one statement."""
    starts = [i for i, fragment in enumerate(fragments) if _BLOCK_START.match(fragment)]
    ends = [i for i, fragment in enumerate(fragments) if _BLOCK_END.fullmatch(fragment)]
    if not starts or not ends or ends[-1] < starts[0]:
        return fragments
    block = fragments[starts[0] : ends[-1] + 1]
    body = split_statements(_BLOCK_START.sub("", block[0], count=1)) + block[1:-1]
    if any(map(_CONTROL_FLOW.match, body)):
        body = ["BEGIN " + ";\n".join([*block, "END"])]
    return [*fragments[: starts[0]], *body, *fragments[ends[-1] + 1 :]]


def _find_comment_end(script: str, start: int) -> int:
    """Return the index just past the block comment at ``start``, handling nested comments."""
    depth = 0
    for delimiter in _COMMENT_BRACKET.finditer(script, start):
        depth += 1 if delimiter.group() == "/*" else -1
        if depth == 0:
            return delimiter.end()
    raise ValueError("The SQL has a comment that is never closed")


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return a DataFrame with the same lazy plan, bound to another session of this application."""
    view = f"handover_{uuid.uuid4().hex}"
    database = session.conf.get("spark.sql.globalTempDatabase")
    df.createGlobalTempView(view)
    try:
        return session.table(f"{database}.{view}")
    finally:
        session.catalog.dropGlobalTempView(view)
