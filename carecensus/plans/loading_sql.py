"""DuckDB SQL equivalents of the ``loading`` jobs."""

from collections.abc import Mapping

from carecensus.plans.inputs_sql import RECORD
from carecensus.sources.csv_lines import (
    REGISTRY_HEADERS,
    SNAPSHOT_HEADERS,
    TAXONOMY_HEADERS,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def select_csv_records(lines_table: str, headers: Mapping[str, str]) -> str:
    columns = ", ".join(
        f"line.fields[list_position(header.fields, '{header}')] AS {column}"
        for column, header in headers.items()
    )
    return f"""(
        WITH split AS (
            SELECT file_name, line_no, list_transform(
                regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}', 1),
                lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
            ) AS fields
            FROM {lines_table}
            WHERE line_text <> '' AND regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'))
        SELECT file_name, line.line_no, {columns}
        FROM split AS line JOIN split AS header USING (file_name)
        WHERE header.line_no = 1 AND line.line_no <> 1)"""


REGISTRY_RECORDS = select_csv_records("registry_lines", REGISTRY_HEADERS)
TAXONOMY_RECORDS = select_csv_records("taxonomy_lines", TAXONOMY_HEADERS)

REGISTRY_CSV_LOAD = f"SELECT * FROM {REGISTRY_RECORDS}"

REGISTRY_SNAPSHOT_FROM_CSV = f"""
SELECT {RECORD}
FROM (SELECT * REPLACE (coalesce(org_name, legal_org_name) AS org_name,
                        coalesce(last_name, legal_last_name) AS last_name)
      FROM {select_csv_records("registry_lines", SNAPSHOT_HEADERS)})
WHERE npi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY npi ORDER BY file_name DESC, line_no DESC) = 1"""

TAXONOMY_CSV_LOAD = f"""
SELECT code, max(classification) AS classification, count(*) AS record_count
FROM {TAXONOMY_RECORDS} WHERE code IS NOT NULL GROUP BY code"""
