"""REST resources as a Spark data source.

``rest_json`` fetches one URL per input partition on the executors and parses
the JSON array it returns into rows bound by field name. A failed or
non-array response fails the read, before any staging table is touched.
Register it with ``spark.dataSource.register(RestJsonSource)`` and read with
``spark.read.format("rest_json").schema(s).option("urls", "u1,u2").load()``.
"""

from __future__ import annotations

import json
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


class _UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class RestJsonReader(DataSourceReader):
    def __init__(self, schema, options):
        self.schema = schema
        self.urls = [u for u in options.get("urls", "").split(",") if u]
        self.timeout = float(options.get("timeout", "60"))

    def partitions(self):
        return [_UrlPartition(u) for u in self.urls]

    def read(self, partition):
        with urllib.request.urlopen(partition.url, timeout=self.timeout) as response:
            records = json.loads(response.read().decode("utf-8"))
        if not isinstance(records, list):
            raise ValueError(f"{partition.url} did not return a JSON array")
        names = [f.name for f in self.schema.fields]
        for record in records:
            yield tuple(None if record.get(n) is None else str(record.get(n)) for n in names)


class RestJsonSource(DataSource):
    """Unpaged JSON arrays of flat records; every field is read as text."""

    @classmethod
    def name(cls):
        return "rest_json"

    def schema(self):
        return self.options.get("schema", "")

    def reader(self, schema):
        return RestJsonReader(schema, self.options)
