"""Standard retention policies of the member data lake.

* ``member_records``: profile table; clock on ``creation_date``, 365 days.
* ``ticket_log``: support log; clock on the text column ``date`` written
  ``yyyy-MM-dd HH:mm:ss.SSS``, 200 days.
* ``member_activity``: activity stream; clock on the UTC date of ``event_time``, 90 days.
"""

from __future__ import annotations

import datetime as dt

from lethe.policy import ColumnRule, EntryDate, Policy

DEFAULT_AS_OF = dt.date(2024, 2, 1)

# Personal-data columns of member_records, in table order.
MEMBER_RECORDS_COLUMNS = (
    ColumnRule("full_name"),
    ColumnRule("email"),
    ColumnRule("phone"),
    ColumnRule("household_size"),
    ColumnRule("loyalty_tier"),
    ColumnRule("postcode"),
    ColumnRule("card_number"),
    ColumnRule("score"),
    ColumnRule("balance"),
    ColumnRule("credit_limit"),
    ColumnRule("last_login"),
    ColumnRule("birth_date"),
    ColumnRule("birth_date_text", "date", "yyyy-MM-dd"),
)

TICKET_DATE_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
TICKET_LOG_COLUMNS = (ColumnRule("time"), ColumnRule("comment"), ColumnRule("user_id"))

ACTIVITY_COLUMNS = (
    ColumnRule("ip_address"),
    ColumnRule("user_agent"),
    ColumnRule("latitude"),
    ColumnRule("longitude"),
)


def member_records_policy(as_of: dt.date = DEFAULT_AS_OF, delay: int = 365, **options) -> Policy:
    return Policy(MEMBER_RECORDS_COLUMNS, EntryDate("creation_date", delay), as_of, **options)


def ticket_log_policy(as_of: dt.date = DEFAULT_AS_OF, delay: int = 200, **options) -> Policy:
    entry = EntryDate("date", delay, "date", TICKET_DATE_PATTERN)
    return Policy(TICKET_LOG_COLUMNS, entry, as_of, **options)


def member_activity_policy(
    as_of: dt.date = DEFAULT_AS_OF, delay: int = 90, with_member_ref: bool = False, **options
) -> Policy:
    columns = ACTIVITY_COLUMNS + ((ColumnRule("member_ref"),) if with_member_ref else ())
    return Policy(columns, EntryDate("event_time", delay, "timestamp"), as_of, **options)
