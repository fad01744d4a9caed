import os

from roadwatch.plans.job import run_telematics_job
from roadwatch.sources.tables import table_path


def test_telematics_job_counts(spark, tables, scratch):
    counts = {r.report: r.rows for r in run_telematics_job(spark, table_path(tables, "report_lines"), scratch).collect()}
    assert set(counts) == {"speedfines", "avgspeedfines", "accidents", "rejected"}
    assert counts["rejected"] > 0 and counts["speedfines"] > 0
    again = {r.report: r.rows for r in run_telematics_job(spark, table_path(tables, "report_lines"), scratch).collect()}
    assert again == counts


def test_telematics_job_reads_text_files(spark, tables, scratch):
    from roadwatch.sources.feed import write_feed_files
    from roadwatch.sources.tables import lines_in

    write_feed_files(lines_in(spark, tables), f"{scratch}/feed")
    from_text = {r.report: r.rows for r in run_telematics_job(spark, f"{scratch}/feed", f"{scratch}/out", text=True).collect()}
    from_table = {
        r.report: r.rows for r in run_telematics_job(spark, table_path(tables, "report_lines"), f"{scratch}/out2").collect()
    }
    assert from_text == from_table
