"""Customer data lake project: source feeds, tables, dataflows and the underlying data model."""

from importlib.resources import files

from siltbed.operators.versions import ChangeLog
from siltbed.plans.project import Project

PROJECT = Project(files(__name__))

TEXT_ATTRIBUTES = ("first_name", "last_name", "email", "gender", "job_title")
ATTRIBUTES = (*TEXT_ATTRIBUTES, "amount")
CUSTOMER_COLUMNS = ("id", *ATTRIBUTES)
CUSTOMER_WITH_CONSENT_COLUMNS = (*CUSTOMER_COLUMNS, "allow_contact")
CHANGE_COLUMNS = ("extract_date", "load_flag", *CUSTOMER_COLUMNS)

# Typed CDC feed. Deduplication keeps the earliest-arriving copy of each change.
CHANGE_LOG = ChangeLog(
    keys=("id",), time="extract_date", flag="load_flag", prefer=("row_id",)
)
