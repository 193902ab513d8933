"""Column names and schemas of the input tables.

Registry CSV fields are kept as strings because leading zeros, padding and case are significant.
"""

ADDRESS_COLUMNS = (
    "address_line1",
    "address_line2",
    "city",
    "state",
    "postal_code",
    "country_code",
)
DATE_COLUMNS = ("enumeration_date", "deactivation_date", "reactivation_date")
CODE_COLUMNS = tuple(f"code_{slot}" for slot in range(1, 16))

# Columns required by the five standard reports.
REPORTED_COLUMNS = (*ADDRESS_COLUMNS, *DATE_COLUMNS, *CODE_COLUMNS)

PROVIDER_FIELDS = (
    "entity_type",
    "replacement_npi",
    "org_name",
    "last_name",
    "first_name",
    "credential",
    *ADDRESS_COLUMNS,
    "phone",
    *DATE_COLUMNS,
    *CODE_COLUMNS,
)
PROVIDER_COLUMNS = ("npi", *PROVIDER_FIELDS)

# The entity_type value for organisations, as opposed to individual providers.
ORGANISATION_ENTITY_TYPE = "2"


def _string_schema(*columns: str) -> str:
    return ", ".join(f"{column} string" for column in columns)


LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "providers": _string_schema(*PROVIDER_COLUMNS),
    "provider_updates": (
        "update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
        + _string_schema(*PROVIDER_COLUMNS)
    ),
    "taxonomy": _string_schema(
        "code", "category", "classification", "specialization", "definition"
    ),
    "deactivations": _string_schema("npi", "deactivation_date"),
    "state_names": _string_schema("state_code", "state_name"),
    "registry_lines": LINES_SCHEMA,
    "taxonomy_lines": LINES_SCHEMA,
}
