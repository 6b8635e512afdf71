"""Streaming jobs resume across restarts without losing or repeating replies."""

import os

from helpers import event, landed, odds_body
from pitchline.sources.events import first_landed_events, parse_event_feed
from pitchline.sources.odds import parse_odds_feed
from pitchline.streaming import odds_quotes
from pitchline.streaming.event_ingest import ingest_events_stream, stored_events


def test_event_ingest_restarts_and_late_copies(spark, tmp_path):
    import datetime as dt
    d = dt.date(2024, 6, 1)
    batches = [
        [{"payload_seq": 1, "sport_key": "k", "snapshot_date": d,
          "body": {"data": [event("a", "2024-06-01T18:00:00Z", "A", "B")]}}],
        [{"payload_seq": 2, "sport_key": "k", "snapshot_date": d,
          "body": {"data": [event("a", "2024-06-02T18:00:00Z", "A", "B"), event("b", "2024-06-02T19:00:00Z", "C", "D")]}}],
        # a late copy of the first reply lands again
        [{"payload_seq": 1, "sport_key": "k", "snapshot_date": d,
          "body": {"data": [event("a", "2024-06-01T18:00:00Z", "A", "B")]}}],
    ]
    source = tmp_path / "landing"
    table, checkpoint = str(tmp_path / "events"), str(tmp_path / "checkpoint")
    all_rows = []
    for k, rows in enumerate(batches):
        landed(spark, "event_feed", rows).coalesce(1).write.parquet(str(source / f"part{k}"))
        all_rows += rows
        # a restart per landing: the job resumes from its checkpoint
        ingest_events_stream(spark, str(source / "*"), table, checkpoint)
    got = sorted(tuple(r) for r in stored_events(spark, table).collect())
    want = sorted(tuple(r) for r in first_landed_events(parse_event_feed(landed(spark, "event_feed", all_rows)))
                  .select("id", "sport_key", "sport_title", "commence_time", "home_team", "away_team").collect())
    assert got == want and len(got) == 2
    ingest_events_stream(spark, str(source / "*"), table, checkpoint)
    assert stored_events(spark, table).count() == 2
    assert os.path.isdir(checkpoint)


def test_odds_replies_count_once_across_restarts_and_repeated_batches(spark, tmp_path):
    book = ("x", [("totals", [("Over", 1.9, 8.5), ("Under", 1.8, 8.5)])])
    body = odds_body("2024-06-01T16:00:00Z", [book, ("y", [])])
    reply = {"event_id": "e", "odds_format": "decimal", "body": body}
    first = [reply | {"payload_seq": 1}, reply | {"payload_seq": 2, "http_status": 500}]
    second = [reply | {"payload_seq": 1}, reply | {"payload_seq": 2, "http_status": 500},
              reply | {"payload_seq": 3, "body": odds_body("2024-06-01T15:00:00Z", [])}]
    quotes, rejects = str(tmp_path / "quotes"), str(tmp_path / "rejects")
    for k, rows in enumerate([first, second]):
        landed(spark, "odds_feed", rows).coalesce(1).write.parquet(str(tmp_path / "landing" / f"part{k}"))
        odds_quotes.quotes_stream(spark, str(tmp_path / "landing" / "*"), quotes, rejects, str(tmp_path / "checkpoint"))
    odds_quotes.append_batch_quotes(landed(spark, "odds_feed", second), quotes, rejects)
    got = sorted(map(str, odds_quotes.stored_quotes(spark, quotes).collect()))
    assert got == sorted(map(str, parse_odds_feed(landed(spark, "odds_feed", first + second)).collect())) and len(got) == 4
    # The failed request and the snapshot without bookmakers.
    assert [r.n for r in odds_quotes.stored_reject_counts(spark, rejects).collect()] == [1, 1]
