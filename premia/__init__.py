"""premia: premium and contract reporting on Spark.

The library turns raw partner charges, a contract export and an accounting close into a
reporting star schema (staged tables, dimensions, facts and marts), reconciles finance
figures with accounting, answers metric queries over the schema and runs data-quality
checks that return the offending rows.

Every function builds a lazy DataFrame plan from Spark's own operators; nothing is
collected to the driver except small check summaries.
"""

from premia.config import ReportingConfig

__all__ = ["ReportingConfig"]
