"""The postings export schema and the column name mappings between pipeline stages.

An export uses headers such as ``Job ID``. Inside the library the same column is
``job_id``, and the curated table publishes it as ``Job_ID``.
"""

from collections import Counter
from collections.abc import Sequence

from vacantia.functions.names import safe_name

# The header of a complete export, in order.
EXPORT_HEADER = (
    "Job ID",
    "Agency",
    "Posting Type",
    "# Of Positions",
    "Business Title",
    "Civil Service Title",
    "Title Code",
    "Job Category",
    "Full-Time/Part-Time indicator",
    "Salary Range From",
    "Salary Range To",
    "Salary Frequency",
    "Work Location",
    "Division/Work Unit",
    "Job Description",
    "Minimum Qual Requirements",
    "Preferred Skills",
    "Additional Information",
    "To Apply",
    "Hours/Shift",
    "Work Location 1",
    "Recruitment Contact",
    "Residency Requirement",
    "Posting Date",
    "Post Until",
    "Posting Updated",
    "Process Date",
)

# The headers required to build the curated table.
REQUIRED_HEADERS = (
    "Agency",
    "Posting Type",
    "# Of Positions",
    "Business Title",
    "Civil Service Title",
    "Job Category",
    "Salary Range From",
    "Salary Range To",
    "Salary Frequency",
    "Work Location",
    "Minimum Qual Requirements",
    "Posting Date",
)

# The free-text, sparse and redundant columns dropped from the curated table.
DROPPED_HEADERS = (
    "Job Description",
    "Minimum Qual Requirements",
    "Preferred Skills",
    "Additional Information",
    "To Apply",
    "Recruitment Contact",
    "Residency Requirement",
    "Work Location 1",
    "Division/Work Unit",
)

HEADER_TO_COLUMN = {header: safe_name(header).lower() for header in EXPORT_HEADER}
COLUMN_TO_CURATED_NAME = {
    column: safe_name(header) for header, column in HEADER_TO_COLUMN.items()
}

POSTING_COLUMNS = tuple(HEADER_TO_COLUMN.values())
DROPPED_COLUMNS = tuple(HEADER_TO_COLUMN[header] for header in DROPPED_HEADERS)
LABEL_COLUMNS = (
    "agency",
    "posting_type",
    "business_title",
    "civil_service_title",
    "job_category",
    "salary_frequency",
    "work_location",
)
SALARY_BOUNDS = ("salary_range_from", "salary_range_to")
DATE_COLUMNS = ("posting_date", "post_until", "posting_updated", "process_date")
SCHEDULE_COLUMN = "full_time_part_time_indicator"

ANNUAL_COLUMNS = ("salary_annual_from", "salary_annual_to", "salary_mid_annual")
CALENDAR_COLUMNS = ("posting_year", "posting_month", "posting_quarter")
FEATURE_COLUMNS = (
    *ANNUAL_COLUMNS,
    "degree_level",
    *CALENDAR_COLUMNS,
    "days_since_posted",
    "salary_band",
    "is_full_time",
)
DERIVED_COLUMNS = ("num_positions", *FEATURE_COLUMNS)

# A job is listed once internally and once externally; each listing is a separate posting.
POSTING_KEY = ["job_id", "posting_type"]

_METADATA_COLUMNS = (
    "file_id",
    "record_no",
    "well_formed",
    "rejected_text",
    "extra_fields",
    "extra_columns",
)
RESERVED_NAMES = frozenset((*POSTING_COLUMNS, *DERIVED_COLUMNS, *_METADATA_COLUMNS))


class HeaderError(ValueError):
    """Raised when missing or invalid column names prevent building the curated table."""


def passthrough_name(name: str) -> str:
    """Sanitize an unknown column's name, appending an underscore if the result is reserved."""
    sanitized = safe_name(name)
    return sanitized + "_" if sanitized.lower() in RESERVED_NAMES else sanitized


def library_name(header: str) -> str:
    """Map an export header to its internal name. Unknown headers are unchanged unless reserved."""
    if header in HEADER_TO_COLUMN:
        return HEADER_TO_COLUMN[header]
    return passthrough_name(header) if header.lower() in RESERVED_NAMES else header


def validate_column_names(names: Sequence[str], new_names: Sequence[str]) -> None:
    """Raise ``HeaderError`` if any new name is empty or a case-insensitive duplicate."""
    name_counts = Counter(new.lower() for new in new_names)
    invalid_names = [
        old
        for old, new in zip(names, new_names)
        if not new or name_counts[new.lower()] > 1
    ]
    if invalid_names:
        raise HeaderError(
            f"Column names are empty or clash once made safe: {invalid_names}"
        )


def validate_header(
    header: Sequence[str], required: Sequence[str] = REQUIRED_HEADERS
) -> None:
    """Raise ``HeaderError`` if the header is empty, lacks a required column or has invalid names."""
    if not header:
        raise HeaderError("The export has no header")
    missing_names = [name for name in required if name not in header]
    if missing_names:
        raise HeaderError(f"The export lacks required columns: {missing_names}")
    retained_names = [name for name in header if name not in DROPPED_HEADERS]
    validate_column_names(retained_names, [safe_name(name) for name in retained_names])
