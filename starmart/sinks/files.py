"""Files written by the tasks that hold their bytes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame


def write_files(files: DataFrame) -> int:
    """Write each row's ``content`` to the path or URI in ``target`` and return the number of files.

    A file appears under its name only once it is complete, replacing an earlier one. So a stop or a repeated task leaves no
    half-written file behind, except under a hidden name that readers pass over.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for target, content in zip(batch["target"], batch["content"]):
                system, path = FileSystem.from_uri(target)
                folder, name = path.rsplit("/", 1)
                system.create_dir(folder, recursive=True)
                hidden = f"{folder}/.{name}.{uuid.uuid4().hex}"
                with system.open_output_stream(hidden, compression=None) as stream:
                    stream.write(bytes(content))
                system.move(hidden, path)
            yield batch[["target"]]

    return files.select("target", "content").mapInPandas(write, "target string").count()
