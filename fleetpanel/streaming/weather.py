"""Streaming ingestion of weather responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetpanel.config import STATION_DAY_KEY
from fleetpanel.functions.dates import to_year_month
from fleetpanel.functions.weather import weather_score
from fleetpanel.operators import responses, weather
from fleetpanel.sources.scratch import cached
from fleetpanel.sources.table import Table
from fleetpanel.streaming import runner


def maintain_scores(
    responses_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each station-day's latest observation and its score into ``output_dir/scores``.

    Existing and incoming rows are deduplicated by fetch time, so arrival order does not matter.
    Invalid responses are appended to ``output_dir/unusable``.
    """
    spark = responses_df.sparkSession
    scores_table = Table(spark, f"{output_dir}/scores", to_year_month("date"))

    def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return responses.newest(updates_df.unionByName(existing_df), STATION_DAY_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            responses.clear_parsed_bodies(weather.parse_responses(batch_df))
        ) as parsed_df:
            Table(spark, f"{output_dir}/unusable").append(
                responses.get_invalid_responses(parsed_df), batch_id
            )
            scored_df = weather.get_latest_observations(parsed_df).withColumn(
                "weather_score", weather_score()
            )
            scores_table.merge(scored_df, merge_latest, batch_id)

    return runner.start(responses_df, process_batch, output_dir, trigger_interval)
