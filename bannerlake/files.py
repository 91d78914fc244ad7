"""File listings and small JSON metadata files on any Hadoop-compatible file system."""

import json
import re
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.workspace import unique_name

FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length long"


def literally(path: str) -> str:
    """Escape glob characters so that Spark readers treat `path` as a literal."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def get_input_paths(df: DataFrame) -> list[str]:
    """Return the sorted, URL-decoded paths of the input files of `df`."""
    return sorted(map(unquote, df.inputFiles()))


def list_files(
    spark: SparkSession, paths: list[str], recursive: bool = False
) -> DataFrame:
    """List the non-empty files at or under `paths` as `FILE_LISTING_SCHEMA` rows, without opening them."""
    return spark.read.load(
        list(map(literally, paths)), "binaryFile", recursiveFileLookup=recursive
    ).drop("content")


def fingerprint_inputs(*dfs: DataFrame) -> str:
    """Hash the metadata of the DataFrames' input files. Return a new unique value if any has no input files."""
    paths = [get_input_paths(df) for df in dfs]
    if not all(paths):
        return unique_name()
    files_df = list_files(dfs[0].sparkSession, sum(paths, []))
    return files_df.agg(
        F.hex(F.zeroifnull(F.bit_xor(F.xxhash64(*files_df.columns))))
    ).first()[0]


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    @cached_property
    def _codecs(self):
        return getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)

    def _locate(self, path: str):
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether `path` is an existing directory."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file or directory tree, or 0 if `path` does not exist."""
        fs, hadoop_path = self._locate(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def names_in(self, directory: str) -> set[str]:
        """Return the names of the direct children of `directory`, or an empty set if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return set()
        return {status.getPath().getName() for status in fs.listStatus(hadoop_path)}

    def is_compressed(self, path: str) -> bool:
        """Return whether the file extension matches a compression codec."""
        return self._codecs.getCodec(self._new_path(path)) is not None

    def first_bytes(self, path: str, num_bytes: int) -> bytes:
        """Read up to `num_bytes` from the start of a file, decompressing it if its extension matches a codec."""
        fs, hadoop_path = self._locate(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = (
            codec.createInputStream(fs.open(hadoop_path))
            if codec
            else fs.open(hadoop_path)
        )
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def write_note(self, path: str, value: Any) -> None:
        """Atomically write `value` to a JSON file. Do nothing if the file already exists."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            return
        temp_path = hadoop_path.suffix(f".{unique_name()}.draft")
        stream = fs.create(temp_path)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"Could not write {path}")

    def read_note(self, path: str) -> Any:
        """Read a JSON file, or return None if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read_last_note(self, directory: str) -> Any:
        """Read the JSON file in `directory` whose name sorts last, or return None if there are none."""
        fs, pattern = self._locate(f"{literally(directory)}/*.json")
        sorted_statuses = fs.globStatus(pattern)
        if not sorted_statuses:
            return None
        return self.read_note(
            sorted_statuses[len(sorted_statuses) - 1].getPath().toString()
        )

    def remove_own(self, path: str) -> None:
        """Recursively delete a directory. Use only on uniquely named directories the caller has just created."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
