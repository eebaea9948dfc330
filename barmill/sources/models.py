"""Save and load model ensembles."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmill.boosting.model import Ensemble, FitReport, BoostedModel, Node
from barmill.boosting.profiles import list_member_names
from barmill.errors import FeatureMismatchError, MissingMemberError
from barmill.schemas import SAVED_MODELS_SCHEMA
from barmill.sources import filesystem

MANIFEST_FILE = "manifest.json"


def ensemble_from_table(
    models: DataFrame, features: Sequence[str], required: Sequence[str]
) -> Ensemble:
    """Load an ensemble from a ``saved_models`` table; raise if a ``required`` member is missing."""
    members = sorted(
        map(_to_member, models.toArrow().to_pylist()), key=lambda member: member.name
    )
    return _build_validated_ensemble(features, members, required)


class ModelFolder:
    """A model store with one Parquet file per member and a manifest that defines the ensemble.

    Member files have the columns of a ``saved_models`` table and are stored by version, so a new
    training run does not affect the published ensemble. Writing the manifest atomically replaces
    one member or all of them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.uri = filesystem.qualify_path(spark, folder)

    def save_member(self, member: BoostedModel, version: str) -> None:
        """Write one member with its training report. It is not used until it is published."""
        record = {
            "model_name": member.name,
            "profile": member.profile,
            "fold": member.fold,
            "base_score": member.base_score,
            "trees": member.trees,
            "report": member.report and json.dumps(asdict(member.report)),
        }
        schema = to_arrow_schema(
            StructType.fromDDL(f"{SAVED_MODELS_SCHEMA}, report string")
        )
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist([record], schema), buffer)
        member_uri = f"{self.uri}/{_member_path(member.name, version)}"
        filesystem.write_bytes(member_uri, buffer.getvalue().to_pybytes())

    def find_member(self, name: str, version: str) -> BoostedModel | None:
        """Return the member saved under this name and version, or None if there is none."""
        return self._read(_member_path(name, version))

    def publish(self, ensemble: Ensemble, version: str) -> None:
        """Publish previously saved members as the current ensemble."""
        entries = [_manifest_entry(member, version) for member in ensemble.members]
        self._write_manifest(ensemble.features, entries)

    def publish_member(
        self, member: BoostedModel, features: Sequence[str], version: str
    ) -> None:
        """Upsert one saved member into the manifest by name, leaving the others unchanged."""
        manifest = self._manifest() or {"features": list(features), "members": []}
        if manifest["features"] != list(features):
            raise FeatureMismatchError(
                f"{member.name} has other features than {self.uri} lists"
            )
        entries = {entry["name"]: entry for entry in manifest["members"]}
        entries[member.name] = _manifest_entry(member, version)
        self._write_manifest(features, list(entries.values()))

    def save(self, ensemble: Ensemble, version: str) -> None:
        """Write all members and publish them."""
        for member in ensemble.members:
            self.save_member(member, version)
        self.publish(ensemble, version)

    def features(self) -> list[str] | None:
        """Return the published ensemble's features in order, or None if nothing is published."""
        return (self._manifest() or {}).get("features")

    def load(self, required: Sequence[str] | None = None) -> Ensemble:
        """Load the published ensemble with its feature names.

        Raises ``MissingMemberError`` naming any missing members that are listed in the manifest or
        in ``required``. ``required`` defaults to the 15 standard members, so a partial ensemble is
        never mistaken for a complete one.
        """
        if not (manifest := self._manifest()):
            raise MissingMemberError(f"no ensemble has been published in {self.uri}")
        entries = manifest["members"]
        members = [member for entry in entries if (member := self._read(entry["path"]))]
        required_names = [
            *(list_member_names() if required is None else required),
            *(e["name"] for e in entries),
        ]
        return _build_validated_ensemble(manifest["features"], members, required_names)

    def _manifest(self) -> dict[str, Any] | None:
        manifest_uri = f"{self.uri}/{MANIFEST_FILE}"
        return (
            json.loads(filesystem.read_bytes(manifest_uri))
            if filesystem.exists(manifest_uri)
            else None
        )

    def _write_manifest(
        self, features: Sequence[str], entries: list[dict[str, Any]]
    ) -> None:
        manifest = {"features": list(features), "members": entries}
        filesystem.write_bytes(
            f"{self.uri}/{MANIFEST_FILE}", json.dumps(manifest, indent=2).encode()
        )

    def _read(self, path: str) -> BoostedModel | None:
        member_uri = f"{self.uri}/{path}"
        if not filesystem.exists(member_uri):
            return None
        table = pq.ParquetFile(
            pa.BufferReader(filesystem.read_bytes(member_uri))
        ).read()
        return _to_member(table.to_pylist()[0])


def _member_path(name: str, version: str) -> str:
    return f"members/{version}/{name}.parquet"


def _manifest_entry(member: BoostedModel, version: str) -> dict[str, Any]:
    entry = {"name": member.name, "path": _member_path(member.name, version)}
    if member.report:
        entry |= {
            "validation_r2": member.report.r2,
            "parameters": member.report.parameters,
        }
    return entry


def _to_member(record: Mapping[str, Any]) -> BoostedModel:
    trees = [[Node(**node) for node in tree] for tree in record["trees"]]
    report = FitReport(**json.loads(record["report"])) if record.get("report") else None
    return BoostedModel(
        record["profile"], record["fold"], record["base_score"], trees, report
    )


def _build_validated_ensemble(
    features: Sequence[str], members: Sequence[BoostedModel], required: Iterable[str]
) -> Ensemble:
    if missing := sorted(set(required) - {member.name for member in members}):
        raise MissingMemberError(f"missing ensemble members: {', '.join(missing)}")
    return Ensemble(features, members)
