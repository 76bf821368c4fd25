"""Reference SQL of the queries, by query name, for checking results in DuckDB."""

from __future__ import annotations

from keyflow.plans.feeding_sql import FEEDING_SQL
from keyflow.plans.membership_sql import MEMBERSHIP_SQL
from keyflow.plans.tables_sql import TABLES_SQL
from keyflow.plans.wire_sql import WIRE_SQL


def reference_sql() -> dict[str, str]:
    return {**FEEDING_SQL, **MEMBERSHIP_SQL, **TABLES_SQL, **WIRE_SQL}
