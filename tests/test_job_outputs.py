"""Jobs that write tables keep one output folder per export: running a job
over a second export leaves the first run's table as it was."""

import os

from ledgerlens.plans import diagnostic_reports, experiment_reports


def test_outputs_of_two_exports_do_not_collide(spark, data_root, odd):
    small = os.path.join(data_root, "sf0.001")
    for job in (diagnostic_reports.daily_visits, experiment_reports.exposure_units):
        first = job(spark, small)
        before = sorted(map(tuple, first.collect()))
        job(spark, odd)
        assert sorted(map(tuple, first.collect())) == before
