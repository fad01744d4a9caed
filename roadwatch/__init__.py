"""roadwatch: highway telematics reports as Spark DataFrame jobs.

Vehicles send position reports (time, vid, spd, xway, lane, dir, seg, pos).
From them roadwatch computes three reports, in batch and on Structured
Streaming:

* speed fines: every report above the speed limit;
* average-speed fines: trips whose average speed across an enforcement zone
  (segments 52-56 by default) is above a limit;
* accidents: four stopped reports of one vehicle at one exact place.

Around them sit validated ingest of the raw text feed, CSV delivery of the
reports, and summaries for road operators, fleet owners and feed monitoring.
Every transform takes and returns a DataFrame; nothing is collected to the
driver.
"""

from roadwatch.schema import REPORT_COLUMNS, REPORT_SCHEMA

__all__ = ["REPORT_COLUMNS", "REPORT_SCHEMA"]
