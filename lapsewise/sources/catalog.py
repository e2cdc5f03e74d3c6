"""Expose a folder of tables as a mapping from table name to DataFrame."""

from abc import abstractmethod
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from lapsewise.errors import InputError
from lapsewise.session import run_concurrently
from lapsewise.sources.paths import PathLike, SharedPath


class TableFolder(Mapping[str, DataFrame]):
    """A catalog with one table per top-level file or directory ending in ``suffix``.

    The suffix is case-sensitive and is stripped to get the table name. Tables are loaded lazily on
    first access. ``stems`` maps custom table names to file stems, for example
    ``{"raw_orders": "shop_orders_2024"}``.
    """

    suffix: str

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        stems: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        name_overrides = {
            stem + self.suffix: name for name, stem in (stems or {}).items()
        }
        self._paths = {
            name_overrides.get(entry, entry.removesuffix(self.suffix)): self.folder
            / entry
            for entry in self.folder.names(f"*{self.suffix}")
            if not entry.startswith(("_", "."))
        }
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def _open(self, name: str, path: SharedPath) -> DataFrame:
        """Read the table at ``path``."""

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self.require([name])
            self._opened[name] = self._open(name, self._paths[name])
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._paths

    def __iter__(self) -> Iterator[str]:
        return iter(self._paths)

    def __len__(self) -> int:
        return len(self._paths)

    def require(self, names: Iterable[str]) -> None:
        """Check that the tables exist, raising one ``InputError`` that lists all missing ones."""
        if missing := [name + self.suffix for name in names if name not in self]:
            raise InputError(f"{self.folder} lacks the tables: {', '.join(missing)}")

    def select(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load the named tables concurrently."""
        names = list(names)
        self.require(names)
        return dict(
            zip(
                names,
                run_concurrently(self.spark, self.__getitem__, names),
                strict=True,
            )
        )

    def findings(self, name: str) -> dict[str, DataFrame]:
        """Return DataFrames of the read errors found while loading a table, keyed by error type."""
        return {}

    def fingerprints(self, names: Iterable[str]) -> dict[str, str]:
        """Return a hash per table that changes when its files are added, removed or rewritten."""
        names = list(names)
        self.require(names)
        hashes = run_concurrently(
            self.spark, lambda name: self._paths[name].fingerprint(), names
        )
        return dict(zip(names, hashes, strict=True))
