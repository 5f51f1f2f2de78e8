"""DuckDB statements that state the expected result of jobs, used as test oracles.

Each statement lives in a ``.sql`` file beside the code of its job and reads
the input tables as views named after them (``hourly_readings``,
``file_listing``, ``parameter_catalog``, ``alert_limits``).  Shared steps, the
object-name rule and the typed readings R, are common table expressions in
``sources/readings.sql`` and are put in front of every statement that uses them.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_PRELUDE = _ROOT / "sources" / "readings.sql"


# Statements ending in this suffix state a job's rows without its record ids,
# which no statement can predict; they are used by the tests only.
ROWS_SUFFIX = "_rows"


def _files() -> dict[str, Path]:
    found = {}
    for path in sorted(_ROOT.glob("*/*.sql")):
        if path == _PRELUDE:
            continue
        found[path.stem] = path
    return found


def statement(name: str) -> str:
    """The full DuckDB statement for one job."""
    lines = _files()[name].read_text().splitlines()
    comments = [ln for ln in lines if ln.startswith("--")]
    body = "\n".join(ln for ln in lines if not ln.startswith("--")).strip()
    prelude = _PRELUDE.read_text().strip().rstrip(",")
    head = "\n".join(comments)
    if body.upper().startswith("WITH"):
        return f"{head}\nWITH {prelude},\n{body[4:].lstrip()}"
    return f"{head}\nWITH {prelude}\n{body}"


def all_statements() -> dict[str, str]:
    """Statements of whole job results, by job name."""
    return {name: statement(name) for name in _files() if not name.endswith(ROWS_SUFFIX)}


def row_statements() -> dict[str, str]:
    """Statements of job rows without record ids, by job name."""
    return {name[: -len(ROWS_SUFFIX)]: statement(name) for name in _files() if name.endswith(ROWS_SUFFIX)}
