"""Shared per-trip intermediates of the count jobs.

`TripFacts` builds each intermediate DataFrame once, lazily, from the raw
uploads, so the queries and both export jobs compose the same plan
fragments.  Nothing is computed until a result is written or collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitcounts.operators import counts, profiles, reconcile
from transitcounts.session import materialize
from transitcounts.sources import reports as rp
from transitcounts.sources.reports import K


BUCKET_BYTES = 64 << 20


class TripFacts:
    """Lazily built intermediates over one set of uploads."""

    def __init__(self, uploads: DataFrame):
        self.uploads = uploads

    @cached_property
    def buckets(self) -> int:
        """One for each core or, with more uploads than that, for each 64 MB of them; at most the session's shuffle partitions."""
        spark = self.uploads.sparkSession
        size = int(str(self.uploads._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        most = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return min(most, max(spark.sparkContext.defaultParallelism, size // BUCKET_BYTES))

    def by_trip(self, df: DataFrame) -> DataFrame:
        """`df`, stored in buckets of whole trips, so that no later step has to move them."""
        return materialize(df, bucket_by=K, buckets=self.buckets)

    @cached_property
    def validated(self) -> DataFrame:
        return rp.validate_reports(self.uploads)

    @cached_property
    def reports(self) -> DataFrame:
        """Typed latest valid report per upload id (without way points), materialised."""
        return self.by_trip(rp.parse_reports(rp.latest_uploads(self.uploads)).repartition(self.buckets, *K))

    @cached_property
    def door_counts(self) -> DataFrame:
        """Distinct door counts, partitioned by trip key, materialised."""
        return self.by_trip(counts.door_counts(self.reports, partition=False))

    @cached_property
    def primary(self) -> DataFrame:
        return self.by_trip(counts.primary_device(self.reports))

    @cached_property
    def ranks(self) -> DataFrame:
        return self.by_trip(counts.secondary_devices(self.reports, self.primary))

    @cached_property
    def nominal(self) -> DataFrame:
        return self.by_trip(counts.nominal_stops(self.reports, self.ranks))

    @cached_property
    def headers(self) -> DataFrame:
        return self.by_trip(counts.trip_headers(self.reports, self.primary, self.nominal))

    @cached_property
    def assigned(self) -> DataFrame:
        """Door counts of trips with a primary, with their event numbers."""
        dc = self.door_counts.join(self.primary.select(*K), K, "left_semi")
        return self.by_trip(reconcile.assign_events(dc))

    @cached_property
    def events(self) -> DataFrame:
        """Events of trips with a primary; one grouping of stored counts, which costs less than storing them again."""
        return reconcile.sessionize_events(self.assigned)

    @cached_property
    def all_events(self) -> DataFrame:
        """Events of every trip, also of those with unmatched counts only, which have no primary."""
        return reconcile.sessionize_events(reconcile.assign_events(self.door_counts))

    @cached_property
    def hosts(self) -> DataFrame:
        return reconcile.host_events(self.events, self.ranks)

    @cached_property
    def event_records(self) -> DataFrame:
        """One row per event of a trip with a primary, as the export profiles fold them."""
        return profiles.event_records(
            reconcile.sessionize_events(self.assigned, counts=profiles.walked_counts()), self.ranks)

    @cached_property
    def event_profile_conflicts(self) -> DataFrame:
        """Door conflicts where devices are merged by position and time."""
        merged = profiles.merge_devices(self.event_records, consider_time=True)
        return self.by_trip(reconcile.door_conflicts(self.assigned, profiles.member_hosts(merged)))

    @cached_property
    def conflicts(self) -> DataFrame:
        """Door conflicts where devices are merged by position only, as for stop counts."""
        return self.by_trip(reconcile.door_conflicts(self.assigned, self.hosts))

    @cached_property
    def stop_counts(self) -> DataFrame:
        return reconcile.stop_passenger_counts(self.door_counts, self.nominal, self.conflicts)

    @cached_property
    def trip_keys(self) -> DataFrame:
        """Every trip key with an accepted latest upload and its device count."""
        return self.reports.groupBy(*K).agg(F.count_distinct("device_id").alias("devices"))
