"""The writing jobs on the smallest sample tables."""

from pyspark.sql import functions as F

from pitchline.plans import jobs, study
from pitchline.sources.tables import read_table


def test_enrichment_jobs_write_and_repair(spark, small, tmp_path):
    out = str(tmp_path / "study")
    counts = jobs.build_final_table(spark, small, out)
    final = read_table(spark, f"{out}/final")
    assert counts["final"] == final.count() == study.build_final_table(spark, small).count()
    assert final.groupBy("id").count().filter("count > 1").count() == 0
    events = read_table(spark, f"{out}/events").count()
    routed = read_table(spark, f"{out}/routed")
    assert routed.count() == events
    # every stored event is in final, Extras or Old, or has no start time
    placed = (final.count() + read_table(spark, f"{out}/extras").count() + read_table(spark, f"{out}/old").count()
              + routed.filter(F.col("commence_time").isNull() & F.col("cohort").isin("Main", "IndoorExtras")).count())
    assert placed == events
    again = jobs.ingest_events(spark, small, out)
    assert again["kept"] == 0 and again["stored_after"] == events
    before = read_table(spark, f"{out}/priced").orderBy("id").collect()
    rep = jobs.repair_priced(spark, small, out)
    after = read_table(spark, f"{out}/priced").orderBy("id").collect()
    assert rep["rows"] == len(before) == len(after)
    assert jobs.weather_report_tables(spark, out)["stats_by_wind"] > 0
    vr = jobs.venue_season_report(spark, small, out)
    assert vr["game_log"] > 0 and vr["summary"] > 0
    assert jobs.price_finished_games_sheet(spark, small, out)["rows"] > 0
