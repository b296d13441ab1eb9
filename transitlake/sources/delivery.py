"""The landed files of chosen resources: what a loader is given."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit, map_values

from transitlake import schemas
from transitlake.errors import RejectedInput
from transitlake.sources.catalog import RESOURCE_COLUMNS, Resource

Members = dict[str, list[str]]


@dataclass(frozen=True)
class Delivery:
    """Chosen resources of one dataset, and a table of landed files in which to find theirs.

    A caller that already knows the `members` can spare the job that would look them up. The
    `fingerprints` of a manifest say, for each resource, exactly which files these are.
    """

    resources: list[Resource]
    landed: DataFrame
    known_members: Members | None = None
    fingerprints: dict[str, str] = field(default_factory=dict)

    @property
    def sources(self) -> dict[str, int | None]:
        """The fingerprint of each resource that has one, with its year."""
        known = (
            each for each in self.resources if each.resource_id in self.fingerprints
        )
        return {self.fingerprints[each.resource_id]: each.year for each in known}

    @property
    def years(self) -> list[int]:
        return sorted(
            resource.year for resource in self.resources if resource.year is not None
        )

    @cached_property
    def files(self) -> DataFrame:
        """The files of the resources, each with the columns of its resource.

        The resources are constants of the plan. Their ids reach the scan, which can then skip
        other content, and no file is shuffled for a join on its resource, a very hot key.
        """
        ids = [resource.resource_id for resource in self.resources]
        described = [
            f"resource.{name}" for name in RESOURCE_COLUMNS if name != "resource_id"
        ]
        return (
            self.landed.filter(col("resource_id").isin(ids))
            .withColumn("resource", self._by_id()[col("resource_id")])
            .selectExpr("* EXCEPT (resource)", *described)
        )

    @cached_property
    def members(self) -> Members:
        """The distinct member names of each resource that has any file. Logs have no members."""
        if self.known_members is not None:
            return self.known_members
        name = "file_name" if "file_name" in self.landed.columns else "string(NULL)"
        names = self.files.groupBy("resource_id").agg(
            expr(f"sort_array(collect_set({name}))")
        )
        return dict(names.collect())

    def resource_table(self) -> DataFrame:
        return self.landed.sparkSession.tvf.inline(map_values(self._by_id()))

    def only_years(self, years: Collection[int]) -> Delivery:
        return replace(
            self, resources=[each for each in self.resources if each.year in years]
        )

    def require_files(self) -> Delivery:
        """Fail if a resource has no landed file: loading it would silently empty its year."""
        for resource in self.resources:
            if resource.resource_id not in self.members:
                raise RejectedInput(
                    f"no file has landed for resource {resource.resource_id}"
                )
        return self

    def _by_id(self) -> Column:
        listed = json.dumps(
            {each.resource_id: each._asdict() for each in self.resources}
        )
        return from_json(lit(listed), f"map<string, struct<{schemas.RESOURCE}>>")
