"""Provider answers: what counts as sent, what is retried, and how failures are labelled.

These values must agree with the delivery job and the reports over its log:

- a status below 400 is a success (so a 3xx counts as sent);
- 429, 500, 502, 503 and 504 are retried, and so is a raised exception
  (logged with a NULL status);
- every other status is a final client error (400, 401 and 501 among them).

Failure labels: ``status_<code>_exhausted_after_<n>_retries`` for a retryable
status on the last try, ``client_error_status_<code>`` for a final error and
``exception:<text>`` when the client raised on the last try.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOO_MANY_REQUESTS = 429
RETRYABLE_STATUS = (TOO_MANY_REQUESTS, 500, 502, 503, 504)
SUCCESS_BELOW = 400

SUCCESS, RETRY, CLIENT_ERROR = "success", "retry", "client_error"


def is_success_code(code: int | None) -> bool:
    return code is not None and code < SUCCESS_BELOW


def is_retryable_code(code: int | None) -> bool:
    return code is None or code in RETRYABLE_STATUS


def failure_label_text(code: int | None, attempt: int, error: str | None) -> str:
    """The label of a batch whose last try (number ``attempt``) failed."""
    if code is None:
        return f"exception:{error}"
    if code in RETRYABLE_STATUS:
        return f"status_{code}_exhausted_after_{attempt}_retries"
    return f"client_error_status_{code}"


def is_success(status_code: str | Column) -> Column:
    """TRUE for a status below 400, FALSE otherwise (a NULL status is a raised call)."""
    c = F.col(status_code) if isinstance(status_code, str) else status_code
    return F.coalesce(c < SUCCESS_BELOW, F.lit(False))


def is_error(status_code: str | Column) -> Column:
    """TRUE for a raised call (NULL status) or a status of 400 or more."""
    return ~is_success(status_code)


def attempt_outcome(status_code: str | Column) -> Column:
    c = F.col(status_code) if isinstance(status_code, str) else status_code
    return (F.when(c.isNull() | c.isin(*RETRYABLE_STATUS), F.lit(RETRY))
            .when(c < SUCCESS_BELOW, F.lit(SUCCESS))
            .otherwise(F.lit(CLIENT_ERROR)))


def failure_label(status_code: str | Column, attempt: str | Column, error: str | Column) -> Column:
    """The failure label built from a batch's last attempt row."""
    c = F.col(status_code) if isinstance(status_code, str) else status_code
    a = F.col(attempt) if isinstance(attempt, str) else attempt
    e = F.col(error) if isinstance(error, str) else error
    return (F.when(c.isNull(), F.concat(F.lit("exception:"), e))
            .when(c.isin(*RETRYABLE_STATUS),
                  F.format_string("status_%d_exhausted_after_%d_retries", c, a))
            .otherwise(F.format_string("client_error_status_%d", c)))
