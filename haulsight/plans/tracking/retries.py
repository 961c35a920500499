"""Evaluate retry policies against logged attempts, without sending requests or sleeping."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lag,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from haulsight.functions.rules import REASONS_COLUMN, accepted
from haulsight.functions.times import SECOND, elapsed
from haulsight.plans.tracking.responses import (
    OK,
    RATE_LIMITED,
    SERVER_ERROR,
    check_response_schema,
    classify_responses,
)


@dataclass(frozen=True)
class RetryPolicy:
    """Try up to ``max_attempts`` times with exponential backoff, or ``retry_after`` on a 429."""

    max_attempts: int = 4
    backoff_base: float = 2.0

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")

    def wait_due(self) -> Column:
        """Return the retry delay in seconds for a classified attempt, or null if not retriable."""
        return _retry_delay(
            struct(*_SLOT_FIELDS), col("attempt"), lit(self.backoff_base)
        )


DEFAULT_POLICY = RetryPolicy()

_SLOT_FIELDS = ("status_code", "response_class", "retry_after")


def _retry_delay(
    response: Column, attempt: Column | int, backoff_base: Column
) -> Column:
    response_class = response["response_class"]
    return when(
        response_class == RATE_LIMITED, response["retry_after"].cast("double")
    ).when(response_class == SERVER_ERROR, F.pow(backoff_base, attempt))


def aggregate_attempt_slots(
    attempts: DataFrame,
    num_slots: int,
    keep: Sequence[str] = (),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Collect the classified responses to each call's first ``num_slots`` attempts into ``slots``.

    The aggregate is fixed-size, idempotent and order-independent, so it can also merge the
    ``earlier`` slots from previous micro-batches of a stream.
    """
    response = struct(*_SLOT_FIELDS, *keep).alias("answer")
    responses = classify_responses(attempts).select("request_id", "attempt", response)
    if earlier is not None:
        previous_responses = earlier.select("request_id", posexplode("slots"))
        responses = responses.union(
            previous_responses.withColumn("pos", col("pos") + 1)
        )
    slots = [
        F.max(when(col("attempt") == i + 1, col("answer"))) for i in range(num_slots)
    ]
    return responses.groupBy("request_id").agg(array(*slots).alias("slots"))


def _with_retry_outcome(
    calls: DataFrame, num_slots: int, max_attempts: Column, backoff_base: Column
) -> DataFrame:
    delays = [
        _retry_delay(col("slots")[i], i + 1, backoff_base) for i in range(num_slots)
    ]
    stop_indices = [when(delay.isNull(), i) for i, delay in enumerate(delays)]
    retry_count = col("retried")
    terminal_response = col("final")
    outcome = (
        when(terminal_response["response_class"] == OK, "success")
        .when(terminal_response.isNotNull(), "failed")
        .when(retry_count == max_attempts, "exhausted")
        .otherwise("pending")
    )
    total_wait = sum(
        when(retry_count > i, delay).otherwise(0.0) for i, delay in enumerate(delays)
    )
    return (
        calls.withColumn("retried", least(*stop_indices, max_attempts))
        .withColumn(
            "final", when(retry_count < max_attempts, get("slots", retry_count))
        )
        .withColumn("last", coalesce(terminal_response, get("slots", retry_count - 1)))
        .select(
            *calls.columns,
            "last",
            outcome.alias("outcome"),
            (retry_count + terminal_response.isNotNull().cast("bigint")).alias(
                "attempts"
            ),
            col("last.status_code").alias("final_status"),
            total_wait.alias("wait_s"),
        )
    )


def apply_retry_policy(calls: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Add ``retry_outcomes`` columns and the ``last`` slot used to ``aggregate_attempt_slots`` rows."""
    limit = policy.max_attempts
    return _with_retry_outcome(calls, limit, lit(limit), lit(policy.backoff_base))


def retry_outcomes(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_POLICY, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each call's ``outcome``, ``attempts`` used, ``final_status`` and required ``wait_s``.

    Attempts are counted from 1 until the first terminal response ('success' or 'failed'), the
    policy's limit ('exhausted') or the first attempt missing from the log ('pending'). ``keep``
    lists additional columns to take from the last attempt used.
    """
    calls = apply_retry_policy(
        aggregate_attempt_slots(attempts, policy.max_attempts, keep), policy
    )
    return calls.select("*", *[f"last.{name}" for name in keep]).drop("slots", "last")


def compare_policies(attempts: DataFrame, policies: Sequence[RetryPolicy]) -> DataFrame:
    """Simulate each policy on the logged responses and summarise its outcomes and wait times.

    The log is parsed and shuffled once, regardless of the number of policies.
    """
    num_slots = max(policy.max_attempts for policy in policies)
    policy_columns = ["max_attempts", "backoff_base"]
    policy_array = array(
        *[struct(lit(p.max_attempts), lit(float(p.backoff_base))) for p in policies]
    )
    calls = aggregate_attempt_slots(attempts, num_slots).select(
        "slots", inline(policy_array).alias(*policy_columns)
    )
    outcome, wait = col("outcome"), col("wait_s")
    # Placeholder rows keep every policy in the result even when the log is empty.
    placeholders = attempts.sparkSession.tvf.inline(policy_array).toDF(*policy_columns)
    return (
        _with_retry_outcome(calls, num_slots, *map(col, policy_columns))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*policy_columns)
        .agg(
            count(outcome).alias("calls"),
            count_if(outcome == "success").alias("succeeded"),
            *[
                count_if(outcome == name).alias(name)
                for name in ("failed", "exhausted", "pending")
            ],
            F.sum(zeroifnull("attempts")).alias("attempts"),
            F.sum(zeroifnull(wait)).alias("total_wait_s"),
            F.max(wait).alias("max_wait_s"),
            avg(when(outcome == "success", wait)).alias("avg_success_wait_s"),
        )
    )


def build_call_results(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each call's validated shipment record or final error, along with its last response.

    ``result`` is the retry outcome, with 'success' split into 'accepted' and 'schema_breach'. A
    ``delay_days`` value that overflows its column type is also a schema violation.
    """
    calls = check_response_schema(
        retry_outcomes(attempts, policy, keep=["body", "message"])
    )
    delay_overflows = accepted() & col("record.delay_days").isNull()
    calls = calls.withColumn(
        REASONS_COLUMN,
        when(delay_overflows, "INVALID_DELAY").otherwise(col(REASONS_COLUMN)),
    )
    outcome = col("outcome")
    succeeded = outcome == "success"
    result = (
        when(~succeeded, outcome)
        .when(accepted(), "accepted")
        .otherwise("schema_breach")
    )
    return calls.withColumn(
        "record", when(succeeded & accepted(), col("record"))
    ).select(
        "request_id",
        result.alias("result"),
        "record.*",
        when(outcome.isin("failed", "exhausted"), col("message")).alias("message"),
        when(succeeded, col(REASONS_COLUMN)).alias(REASONS_COLUMN),
        "attempts",
        "wait_s",
        "final_status",
        "body",
    )


def find_policy_violations(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find attempts that violate the policy, labelled 'too_many', 'after_final' or 'too_soon'.

    An attempt beyond the limit does not need its predecessor, so it gets its own window partition.
    This bounds each partition to the allowed attempts, however often a caller retried.
    """
    attempt = col("attempt")
    previous = col("before")
    classified = (
        classify_responses(attempts)
        .select(
            "request_id",
            "attempt",
            "caller",
            "sent_at",
            policy.wait_due().alias("wait"),
        )
        .distinct()
    )
    exceeds_limit = attempt > policy.max_attempts
    attempt_window = Window.partitionBy(
        "request_id", when(exceeds_limit, attempt)
    ).orderBy("attempt")
    lagged_attempt = lag(struct("attempt", "sent_at", "wait")).over(attempt_window)
    is_consecutive = previous["attempt"] + 1 == attempt
    early_s = previous["wait"] - elapsed(previous["sent_at"], col("sent_at"), SECOND)
    violation = (
        when(exceeds_limit, "too_many")
        .when(is_consecutive & previous["wait"].isNull(), "after_final")
        .when(is_consecutive & (early_s > 0), "too_soon")
    )
    return (
        classified.withColumn("before", lagged_attempt)
        .withColumn("breach", violation)
        .filter(col("breach").isNotNull())
        .select(
            "request_id",
            "attempt",
            "caller",
            "breach",
            when(col("breach") == "too_soon", early_s).alias("early_s"),
        )
    )
