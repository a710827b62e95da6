"""Jobs on the chat log: what users ask about their uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators.text import rules_as_sql_case, tag_questions
from tablescope.sources.tables import read_table


def chat_intents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chat question tagged with its first matching intent and fixed confidence."""
    return tag_questions(read_table(spark, tables_dir, "chat_log"), "question", ["message_id"])


_INTENT_SQL, _CONF_SQL = rules_as_sql_case("q")

# Reference SQL for chat_intents. DuckDB's lower() and a strip of Unicode white space.
CHAT_INTENTS_SQL = f"""
WITH n AS (
  SELECT message_id,
         coalesce(regexp_replace(lower(question), '^[\\s\\x1c-\\x1f\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+|[\\s\\x1c-\\x1f\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+$', '', 'g'), '') AS q
  FROM chat_log)
SELECT message_id, {_INTENT_SQL} AS intent, ({_CONF_SQL})::DOUBLE AS confidence FROM n
"""
