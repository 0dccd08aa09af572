"""Parse follow-up extract records into typed referrals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_extract

from vouchline.plans.cleaning import clean_table
from vouchline.sources.extracts import get_cell_by_header
from vouchline.sources.schemas import REFERRAL_FIELDS, REFERRALS, ColumnKind

_LOOKUP_ID_PATTERN = r"\A([0-9]{1,18})(?:\.0)?\z"


def _extract_raw_field(name: str) -> Column:
    cell = get_cell_by_header(name)
    if REFERRALS.columns[name] is ColumnKind.INTEGER:
        cell = regexp_extract(cell, _LOOKUP_ID_PATTERN, 1).try_cast("bigint")
    return cell.alias(name)


def parse_accepted_referrals(records: DataFrame) -> DataFrame:
    """Parse well-formed records into cleaned referrals with their file id and line number. Missing columns are null."""
    accepted = records.where("problem IS NULL")
    return clean_table(
        accepted.select(
            "file_id", "line_no", *map(_extract_raw_field, REFERRAL_FIELDS)
        ),
        REFERRALS,
    )


def validate_lines(records: DataFrame) -> DataFrame:
    """Parse each line into a cleaned referral with an ``outcome``.

    Rejected lines also keep their raw text and the first rejection ``reason``.
    """
    rejection = expr(
        "if(problem IS NULL, NULL, struct(line, problem AS reason)) AS rejection"
    )
    lines = clean_table(
        records.select(
            "file_id", "line_no", *map(_extract_raw_field, REFERRAL_FIELDS), rejection
        ),
        REFERRALS,
    )
    outcome = "if(rejection IS NULL, 'accepted', 'rejected') AS outcome"
    return lines.selectExpr("* EXCEPT (rejection)", "rejection.*", outcome)
