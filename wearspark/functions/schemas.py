"""Declared schemas for the device and questionnaire payloads.

Bodies are stored as JSON text and read with ``from_json`` against these
schemas; nothing is inferred. Fractional sample values are declared as
decimals so that their text is read exactly (a string field would pass a
float through a double), and a quoted number such as ``"12"`` parses into
a decimal field as that number. Every schema carries a corrupt-record field
so one parse tells both whether the body is JSON and what it holds.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Record type -> the resource name used inside its body
# (`activities-<resource>` and `activities-<resource>-intraday`).
ACTIVITY_RESOURCES = {
    "steps": "steps",
    "calories": "calories",
    "distance": "distance",
    "sedentary": "minutesSedentary",
    "heartrate": "heart",
}
ACTIVITY_TYPES = tuple(ACTIVITY_RESOURCES)
RECORD_TYPES = ("sleep",) + ACTIVITY_TYPES

# Sleep stage levels pivoted into the hourly sleep tables, in column order.
SLEEP_LEVELS = ("light", "rem", "deep", "wake")

# Exact decimal used for a value read from its JSON text.
EXACT = T.DecimalType(38, 18)

_INTERVAL = T.StructType(
    [
        T.StructField("dateTime", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("seconds", T.StringType()),
    ]
)

_LEVEL_SUMMARY = T.StructType(
    [T.StructField(level, T.StructType([T.StructField("minutes", T.StringType())])) for level in SLEEP_LEVELS]
)

# Text fields of one sleep log, in the order the summary tables list them.
SLEEP_LOG_TEXT_FIELDS = (
    "logId",
    "dateOfSleep",
    "startTime",
    "endTime",
    "duration",
    "efficiency",
    "isMainSleep",
    "minutesAfterWakeup",
    "minutesAsleep",
    "minutesAwake",
    "minutesToFallAsleep",
    "timeInBed",
    "type",
)

SLEEP_DAY_FIELDS = ("totalMinutesAsleep", "totalSleepRecords", "totalTimeInBed")

SLEEP_LOG = T.StructType(
    [T.StructField(name, T.StringType()) for name in SLEEP_LOG_TEXT_FIELDS]
    + [
        T.StructField(
            "levels",
            T.StructType(
                [
                    T.StructField("data", T.ArrayType(_INTERVAL)),
                    T.StructField("shortData", T.ArrayType(_INTERVAL)),
                    T.StructField("summary", _LEVEL_SUMMARY),
                ]
            ),
        )
    ]
)

SLEEP_BODY = T.StructType(
    [
        T.StructField("sleep", T.ArrayType(SLEEP_LOG)),
        T.StructField(
            "summary",
            T.StructType([T.StructField(name, T.StringType()) for name in SLEEP_DAY_FIELDS]),
        ),
        T.StructField("errors", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

# One questionnaire response as listed by the forms service.
ANSWER = T.StructType(
    [
        T.StructField("questionId", T.StringType()),
        T.StructField(
            "textAnswers",
            T.StructType(
                [T.StructField("answers", T.ArrayType(T.StructType([T.StructField("value", T.StringType())])))]
            ),
        ),
    ]
)

RESPONSE = T.StructType(
    [
        T.StructField("responseId", T.StringType()),
        T.StructField("createTime", T.StringType()),
        T.StructField("lastSubmittedTime", T.StringType()),
        T.StructField("answers", T.MapType(T.StringType(), ANSWER)),
    ]
)

# Answer columns of the responses table, in table order, with their types.
ANSWER_COLUMNS = (
    ("motivated_level", "smallint"),
    ("happiness_level", "smallint"),
    ("tiredness_level", "smallint"),
    ("breakfast_yday", "boolean"),
    ("lunch_yday", "boolean"),
    ("snack_amount_yday", "smallint"),
    ("minutes_assignments_yday", "smallint"),
    ("minutes_self_study_yday", "smallint"),
    ("minutes_job_hunting_yday", "smallint"),
    ("minutes_exercises_yday", "smallint"),
)

# The question-map target that fills both meal columns.
MEALS_TARGET = "meals_yday"
