"""Atomic, versioned publishing, so an interrupted job never corrupts the data that readers see.

Every write goes to a new folder under ``data/``. Only after it succeeds is a numbered manifest
added under ``versions/`` to make it visible to readers. Nothing is overwritten or deleted.
"""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from fleetpanel.sources import files


@dataclass(frozen=True)
class Versions:
    """Log of the published versions of the table or model at ``path``."""

    spark: SparkSession
    path: str

    def newest(self) -> dict:
        """Return the latest manifest, or an empty dict if nothing has been published."""
        names = files.list_folder(self.spark, f"{self.path}/versions")
        if not names:
            return {}
        return json.loads(
            files.read_first_line(self.spark, f"{self.path}/versions/{names[-1]}")
        )

    def required(self) -> dict:
        manifest = self.newest()
        if not manifest:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return manifest

    def publish(self, manifest: dict, after: dict | None = None) -> None:
        """Publish a new version. Fail if a base version ``after`` is given and is no longer the latest."""
        next_version = (self.newest() if after is None else after).get("number", 0) + 1
        manifest_json = json.dumps({**manifest, "number": next_version})
        try:
            files.create_text(
                self.spark,
                f"{self.path}/versions/{next_version:010d}.json",
                manifest_json,
            )
        except FileExistsError:
            if after is not None:
                raise
            self.publish(manifest)


def new_data_folder() -> str:
    """Generate a unique data folder path, relative to the table or model root."""
    return f"data/{uuid.uuid4().hex}"
