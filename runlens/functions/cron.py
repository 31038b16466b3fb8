"""Schedule times of five-field cron texts: minute, hour, day of month, month, day of week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Least and greatest value of each field; 0 and 7 are both Sunday.
FIELDS = {"minute": (0, 59), "hour": (0, 23), "day": (1, 31), "month": (1, 12), "weekday": (0, 7)}

# A star, a number or a range, with or without a step.
_PART = r"^(?:\*|(\d{1,4})(?:-(\d{1,4}))?)(?:/(\d{1,4}))?$"


def field_values(text: Column, least: int, greatest: int) -> Column:
    """The numbers that one cron field stands for, as an array; null if it is invalid.

    A step after a single number counts on to the end of the field.
    """

    def part_values(part: Column) -> Column:
        number = lambda i: F.nullif(F.regexp_extract(part, _PART, i), F.lit("")).cast("int")
        first = F.coalesce(number(1), F.lit(least))
        alone = number(1).isNotNull() & number(3).isNull()
        last = F.coalesce(number(2), F.when(alone, first), F.lit(greatest))
        step = F.coalesce(number(3), F.lit(1))
        valid = part.rlike(_PART) & first.between(least, greatest) & last.between(first, F.lit(greatest)) & (step > 0)
        return F.when(valid, F.sequence(F.when(valid, first), F.when(valid, last), F.when(valid, step)))

    return F.array_distinct(F.flatten(F.transform(F.split(text, ","), part_values)))


def schedule_times(crons: DataFrame, cron: str, start: str, end: str, name: str = "schedule_time") -> DataFrame:
    """The rows of ``crons``, once for each minute from ``start`` to before ``end``
    that column ``cron`` matches.

    If both day fields are restricted, either may match.  An invalid or null cron
    matches never.  Only matching days, hours and minutes are ever generated.
    """
    fields = F.split(F.trim(F.col(cron)), r"\s+")
    sets = F.struct(
        *[field_values(F.try_element_at(fields, F.lit(i + 1)), *FIELDS[f]).alias(f) for i, f in enumerate(FIELDS)],
        (F.try_element_at(fields, F.lit(3)) != "*").alias("by_day"), (F.try_element_at(fields, F.lit(5)) != "*").alias("by_weekday"),
        F.size(fields).alias("size"),
    )
    valid = " and ".join(f"_c.{f} is not null" for f in FIELDS)
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    weekday = F.dayofweek("_day") - 1
    on_day = F.array_contains("_c.day", F.dayofmonth("_day"))
    on_weekday = F.array_contains("_c.weekday", weekday) | ((weekday == 0) & F.array_contains("_c.weekday", F.lit(7)))
    either = F.when(F.col("_c.by_day") & F.col("_c.by_weekday"), on_day | on_weekday).otherwise(on_day & on_weekday)
    time = F.to_timestamp_ntz(F.concat(F.col("_day").cast("string"), F.format_string(" %02d:%02d:00", "_hour", "_minute")))
    return (
        crons.withColumn("_c", sets).where(f"_c.size = 5 and {valid}")
        .withColumn("_day", F.explode(days))
        .where(F.array_contains("_c.month", F.month("_day")) & either)
        .withColumn("_hour", F.explode("_c.hour")).withColumn("_minute", F.explode("_c.minute"))
        .select(*crons.columns, time.alias(name))
        .where((F.col(name) >= F.to_timestamp_ntz(F.lit(start))) & (F.col(name) < F.to_timestamp_ntz(F.lit(end))))
    )
