"""Loading settings and fixed texts.

The reason texts, blocked lists and panel names below are part of the interface
with the forms database and the people who read rejection reports: reports and
re-queue rules match on them, so they are kept exactly as written (spacing included).
Site-specific choices (institution pattern, slot cap, length limits) are plain
parameters that callers may override.
"""

from __future__ import annotations

# Default study row of the controls table.
DEFAULT_STUDY = "ALL"
# Laboratory whose ALL row is the last fallback for every setting.
DEFAULT_LABORATORY = "CDW"

# Laboratory names used by the feeds.
WAREHOUSE_LAB = "CDW"
OBSERVATION_LAB = "OBS"
# Laboratories whose test map ignores the map version.
VERSIONLESS_LABS = ("NETTRIALS", "PARTNER")

# Institutions whose patients are eligible for loading (SQL LIKE pattern, case-sensitive).
INSTITUTION_PATTERN = "%MHC%"

# Blocked test names and blocked result texts, compared upper-cased and trimmed.
BLOCKED_TESTS = (".", "TEMPERATURE")
BLOCKED_RESULTS = ("DUPLICATE TEST", "SEE BELOW", "SEE NOTE", "SEE COMMENT")

# Length limits of the forms database.
MAX_RESULT_LENGTH = 20
MAX_RANGE_LENGTH = 30
MAX_OBSERVATION_RESULT_LENGTH = 200
NAME_AS_ANALYTE_LENGTH = 20

# Highest slot (numbered visit occurrence) a visit can hold.
SLOT_CAP = 95

# Catch-all placement for mapped results that no panel holds.
OTHER_LABS_PANEL = "LAB_ALL"
OTHER_LABS_SUBSET = "LABA"
OTHER_LABS_VISIT = "OTHER LABS"

# Test ids that mean "no real test" in the direct map.
PLACEHOLDER_TEST_IDS = ("NONE", "unknown")

# Prefix added to the reason of a re-queued row.
REQUEUE_PREFIX = "Reloaded due to: "

# Rejection reasons, in the order the validation chain evaluates them.
REASON_LAB_NOT_DEFINED = 'Laboratory "{lab}" not defined for study.'
REASON_STUDY_STOPPED = "Study is no longer loading labs."
REASON_RESULT_TOO_LONG = "RESULT has length greater than 20 characters."
REASON_RANGE_TOO_LONG = "NORMAL_VALUE to Long (> 30)"
REASON_REPEAT_ENROLMENT = "Study does not allow Patient on Study more than once."
REASON_NOT_ON_STUDY = "Patient not on-study"
REASON_RESULT_NULL = "Lab Result is null"
REASON_SAMPLE_NULL = "Sample Date/Time is Null"
REASON_SAMPLE_INVALID = "Sample date is invalid"
REASON_TEST_INVALID = "Lab Test is invalid"
REASON_RESULT_INVALID = "Lab Result is invalid"
REASON_PRESTUDY_NULL = "PreStudy Lab Date is NULL."
REASON_BEFORE_PRESTUDY = "Lab Sample Date is less than PreStudy Lab Date + Offset"
REASON_AFTER_OFFSTUDY = "Lab Sample Date is more than {days} days after Off Study Date"
REASON_ANALYTE_UNKNOWN = "Mapped OC_LAB_QUESTION not a valid OC Question"
REASON_DOUBLE_MAPPED = "Lab Test Component ID ({test_id}) is double-mapped."
REASON_SEVERAL_PANELS = "OC_Lab_Question on more than one Panel"
REASON_NO_OTHER_LABS = 'Study/Lab {study}/{lab} does not load "Other Labs".'
REASON_UNMAPPED = "Lab Test is unmapped"
REASON_NOT_IN_PANEL = "Invalid OC question used in mapping"
REASON_SEVERAL_FORMS = "Lab Panel and Subset have Multiple DCIs"
REASON_FORM_NEEDS_TIME = "DCI requires time"
REASON_NO_ACTIVE_BOOK = "No Active DCI BOOK for Study"
REASON_INVALID_UNIT = "Invalid Unit of Measure"
REASON_INVALID_QUALIFIER = "Invalid Qualifying Value"
REASON_SLOTS_FULL = "SubEvent Has Reached 95+.  Lab Not Loaded."
REASON_INVALID_VISIT = "Invalid Event Name."
REASON_NULL_VISIT = "NULL Event Name."
REASON_NO_DOCUMENT = "Update Record missing its Event and Subevent"
REASON_BLOCKED_CODE = "Invalid LABTEST_CODE Value"
REASON_DUPLICATE_OF = "Duplicate of record {record_id}"
REASON_NO_STUDY = "Study could not be resolved"
REASON_BAD_TRANSFORM = "Study transform failed"

# Questions of a stored lab panel.
Q_ANALYTE = "LPARM"
Q_VALUE = "LVALUE"
Q_UNIT = "LAB_UOM"
Q_CODE = "LAB_DATA_CODE"
Q_SOURCE = "LAB_DATA_SOURCE"
Q_RANGE = "NORMAL_VALUES"
Q_PANEL = "LAB_PANEL"
# Question group of every lab cell in a load file.
QUESTION_GROUP = "LAB"

# Ledger statuses.
ST_NEW, ST_ERROR, ST_DUPLICATE = "N", "E", "X"
ST_ARCHIVED, ST_REVIEW, ST_READY = "A", "R", "L"
ST_UPDATE, ST_RELOAD, ST_DEFERRED = "W", "S", "D"
ST_INSERTED, ST_UPDATED = "C", "U"
LOADED_STATUSES = (ST_INSERTED, ST_UPDATED, ST_READY)
