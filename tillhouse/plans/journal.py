"""Journal of the builds started on a target."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import SparkSession

from tillhouse.functions.prices import PriceParsingOptions
from tillhouse.models.options import ModelOptions
from tillhouse.storage.files import FileSystemClient


@dataclass(frozen=True)
class BuildRequest:
    """The source, options and models requested for a build."""

    source: str
    options: ModelOptions
    models: list[str]


class BuildJournal:
    def __init__(self, spark: SparkSession, target: str):
        self._files = FileSystemClient(spark)
        self._folder = f"{target}/_builds"

    def start(self, request: BuildRequest) -> str:
        """Record a new build and return its ID."""
        build_id = f"build-{len(self._files.names(self._folder)) + 1:06d}"
        self._files.create_record(f"{self._folder}/{build_id}.json", asdict(request))
        return build_id

    def resume(self, request: BuildRequest) -> str:
        """Return the ID of the last build, whose request must match. Start a new build if there is none."""
        last_request = self.last_request()
        if last_request is None:
            return self.start(request)
        if last_request != request:
            raise ValueError(
                f"Cannot resume with another source, options or models than the last build had: {last_request}"
            )
        return self._files.names(self._folder)[-1].removesuffix(".json")

    def last_request(self) -> BuildRequest | None:
        filenames = self._files.names(self._folder)
        if not filenames:
            return None
        record = self._files.read_record(f"{self._folder}/{filenames[-1]}")
        options = record["options"]
        options["prices"] = PriceParsingOptions(**options["prices"])
        options |= {
            name: date.fromisoformat(options[name])
            for name in ("calendar_start", "calendar_end")
        }
        return BuildRequest(record["source"], ModelOptions(**options), record["models"])
