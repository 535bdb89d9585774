"""Run user-supplied SQL scripts that load target tables from staging."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from sheetdock.scratch import resolve_hadoop_path
from sheetdock.warehouse.records import list_folder_names, read_text, write_text

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)
_VARIABLE = re.compile(r"\$\{var:(\w+)\}", re.IGNORECASE)
_COMPOUND = re.compile(r"\s*BEGIN\b", re.IGNORECASE)
_QUERY = re.compile(r"[\s(]*(SELECT|WITH|VALUES|FROM)\b", re.IGNORECASE)
# Keywords of statements that are not guaranteed to be idempotent.
_NON_IDEMPOTENT_WRITE = re.compile(
    r"\b(INSERT(?!\s+OVERWRITE)|MERGE\s+INTO|UPDATE|LOAD\s+DATA|EXECUTE|CALL)\b",
    re.IGNORECASE,
)
# The next two patterns capture the target of a destructive statement and the name of a new table.
_REPLACES_TABLE = re.compile(
    r"\b(?:INSERT\s+OVERWRITE(?:\s+TABLE)?|(?:DROP|TRUNCATE|REPLACE)\s+TABLE(?:\s+IF\s+EXISTS)?"
    r"|DELETE\s+FROM|ALTER\s+TABLE(?=.*\b(?:RENAME\s+TO|DROP|SET\s+LOCATION)\b))\s+([\w.]+)",
    re.IGNORECASE | re.DOTALL,
)
_CREATES_TABLE = re.compile(
    r"\b(?:CREATE|REPLACE)\s+TABLE\s+(?!IF\s)([\w.]+)", re.IGNORECASE
)
_READS_TABLE = re.compile(
    r"\b(?:FROM|(?:AS|ALL|UNION)\s+TABLE)\b(.*)", re.IGNORECASE | re.DOTALL
)
_IDENTIFIER = r"\bIDENTIFIER\s*\(([^()]*)\)"


class ScriptError(RuntimeError):
    """Raised when a statement fails. Earlier statements aren't rolled back; later ones don't run.

    ``is_half_done`` indicates whether retrying the script could duplicate or lose rows.
    """

    def __init__(self, statement_no: int, cause: Exception, is_half_done: bool):
        super().__init__(f"Statement {statement_no} failed: {cause}")
        self.statement_no = statement_no
        self.is_half_done = is_half_done


def build_script_variables(db_prefix: str, user: str) -> dict[str, str]:
    """Return the two variables available to every load script."""
    return {"target_db_prefix": db_prefix, "psid": user}


@contextmanager
def temporary_views(**frames: DataFrame) -> Iterator[dict[str, str]]:
    """Register DataFrames as uniquely named temp views and yield the names as script variables."""
    views = {variable: f"{variable}_{uuid.uuid4().hex}" for variable in frames}
    try:
        for variable, df in frames.items():
            df.createTempView(views[variable])
        yield views
    finally:
        for variable, df in frames.items():
            df.sparkSession.catalog.dropTempView(views[variable])


def read_scripts(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the contents of every ``<target_table>.sql`` in a folder, keyed by target."""
    names = list_folder_names(spark, folder)
    if names is None:
        raise FileNotFoundError(f"There is no folder of scripts at {folder}.")
    targets = (name.removesuffix(".sql") for name in names if name.endswith(".sql"))
    return {target: read_text(spark, f"{folder}/{target}.sql") for target in targets}


def write_scripts(
    spark: SparkSession, folder: str, scripts: Mapping[str, str]
) -> list[str]:
    """Write scripts to a folder, skipping those that already exist. Return the new file names."""
    if any("/" in target for target in scripts):
        raise ValueError("The name of a target with a script can't hold a slash.")
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    new_names = sorted(
        {f"{target}.sql" for target in scripts} - set(list_folder_names(spark, folder))
    )
    for name in new_names:
        write_text(spark, f"{folder}/{name}", scripts[name.removesuffix(".sql")])
    return new_names


def _strip_comments_and_quoted(sql: str) -> str:
    """Remove comments, string literals and quoted identifiers from SQL."""
    return re.sub(f"{_COMMENT}|{_QUOTED}", " ", sql, flags=re.DOTALL)


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons. Spark treats a ``BEGIN ... END`` script as one statement."""
    if _COMPOUND.match(_strip_comments_and_quoted(script)):
        return [script]
    return [
        stmt.strip()
        for stmt in _STATEMENT.findall(script)
        if _strip_comments_and_quoted(stmt).strip()
    ]


def _normalize_identifiers(sql: str, variables: Mapping[str, str]) -> str:
    """Return lowercase SQL with quoted, bound and substituted identifiers resolved to plain names.

    Comments and string literals are removed.
    """

    def normalize_token(match: re.Match) -> str:
        if match[1] is not None:
            parts = re.findall(rf":(\w+)|({_QUOTED})", match[1])
            return " " + "".join(
                variables.get(name, quoted[1:-1]) for name, quoted in parts
            )
        return match[0] if match[0].startswith("`") else " "

    sql = _VARIABLE.sub(lambda match: variables.get(match[1].lower(), ""), sql)
    sql = re.sub(
        f"{_COMMENT}|{_QUOTED}|{_IDENTIFIER}",
        normalize_token,
        sql,
        flags=re.I | re.DOTALL,
    )
    return sql.replace("`", "").lower()


def _matches_any_table(table: str, names: Iterable[str]) -> bool:
    """Return whether any name could refer to ``table``. Unqualified names match any database."""
    return any(
        f".{a}".endswith(f".{b}") for n in names for a, b in ((table, n), (n, table))
    )


def _overwrites_own_input(sql: str) -> bool:
    """Return whether the statements overwrite or remove a pre-existing table they have read.

    Scripts use this pattern to append when a table can't be read and written at once: they copy
    the target together with the staged rows, then write the copy back or swap the two. A retry
    would start from the modified target. Tables created by the script itself are ignored.
    Detection is name-based, so it misses tables read through a view defined elsewhere.
    """
    read_names, created_tables = set(), set()
    for statement in sql.split(";"):
        for sources in _READS_TABLE.findall(_REPLACES_TABLE.sub(" AS ", statement)):
            read_names |= set(re.findall(r"[\w.]+", sources)) - created_tables
        if any(
            _matches_any_table(table, read_names)
            for table in _REPLACES_TABLE.findall(statement)
        ):
            return True
        created_tables.update(_CREATES_TABLE.findall(statement))
    return False


def _is_unsafe_to_retry(
    attempted: list[str], error: Exception, variables: Mapping[str, str]
) -> bool:
    """Return whether it is unsafe to retry the attempted statements, the last of which failed."""
    *completed, failed = (
        _normalize_identifiers(statement, variables) for statement in attempted
    )
    if _COMPOUND.match(failed):
        completed.append(failed)
    if any(map(_NON_IDEMPOTENT_WRITE.search, completed)):
        return True
    # A failed append commits nothing, but an overwrite truncates its table once execution starts.
    has_run = not _COMPOUND.match(failed) and not isinstance(
        error, AnalysisException | ValueError
    )
    return _overwrites_own_input(
        ";".join([*completed, failed] if has_run else completed)
    )


def run_script(spark: SparkSession, script: str, variables: Mapping[str, str]) -> int:
    """Run a script's statements in order and return their count. Stop at the first failure.

    Variables are bound as parameters, with ``:name`` or ``IDENTIFIER(:name)``, or substituted into
    the text with ``${var:name}``. Substitution only accepts plain names, to prevent SQL injection.
    Queries are executed and their results discarded, so ``SELECT assert_true(...)`` can guard the
    statements that follow.
    """

    def resolve_variable(match: re.Match) -> str:
        name = match[1].lower()
        if name not in variables:
            raise ValueError(f"the variable {name} has no value")
        if not re.fullmatch(r"[\w.@]+(-[\w.@]+)*", variables[name]):
            raise ValueError(
                f"the value of {name} isn't a plain name, so bind it as :{name}"
            )
        return variables[name]

    statements = split_statements(script)
    for statement_no, statement in enumerate(statements, 1):
        stripped_sql = _strip_comments_and_quoted(statement)
        try:
            result = spark.sql(
                _VARIABLE.sub(resolve_variable, statement), args=dict(variables)
            )
            if _QUERY.match(stripped_sql) and result.columns:
                result.write.format("noop").mode("append").save()
        except (PySparkException, Py4JJavaError, ValueError) as error:
            unsafe_to_retry = _is_unsafe_to_retry(
                statements[:statement_no], error, variables
            )
            raise ScriptError(statement_no, error, unsafe_to_retry) from error
    return len(statements)
