"""Spark session config for external storage. Connector JARs must be on the cluster's classpath.

Credentials are supplied by the caller and excluded from `repr` to keep them out of logs.
"""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ObjectStore:
    """An S3-compatible object store. Self-hosted stores usually require `path_style` access."""

    endpoint: str
    access_key: str = field(repr=False)
    secret_key: str = field(repr=False)
    path_style: bool = True

    def settings(self) -> dict[str, str]:
        """Return the Spark config for reading and writing `s3a://` paths."""
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": str(self.path_style).lower(),
        }
        return {f"spark.hadoop.fs.s3a.{key}": value for key, value in options.items()}


@dataclass(frozen=True)
class IcebergCatalog:
    """An Iceberg catalog backed by a JDBC database."""

    uri: str
    warehouse: str
    user: str = field(repr=False)
    password: str = field(repr=False)

    def settings(self, name: str, store: ObjectStore | None = None) -> dict[str, str]:
        """Return the Spark config that registers this catalog as `name`, with files in `store`."""
        options = {
            "catalog-impl": "org.apache.iceberg.jdbc.JdbcCatalog",
            "uri": self.uri,
            "jdbc.user": self.user,
            "jdbc.password": self.password,
            "warehouse": self.warehouse,
        }
        if store:
            options |= {
                "io-impl": "org.apache.iceberg.aws.s3.S3FileIO",
                "s3.endpoint": store.endpoint,
                "s3.access-key-id": store.access_key,
                "s3.secret-access-key": store.secret_key,
                "s3.path-style-access": str(store.path_style).lower(),
            }
        prefix = f"spark.sql.catalog.{name}"
        settings = {f"{prefix}.{key}": value for key, value in options.items()}
        return {prefix: "org.apache.iceberg.spark.SparkCatalog", **settings}
