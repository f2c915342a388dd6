"""Message sinks: a Kafka topic or a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_messages(messages: DataFrame, target: str, fmt: str = "text", kafka_options: dict[str, str] | None = None) -> None:
    """Publish ``key``/``value`` messages: one line per message in a text
    folder, or one record per message on a Kafka topic named ``target``."""
    if fmt == "kafka":
        (
            messages.select("key", "value").write.format("kafka")
            .option("topic", target).options(**(kafka_options or {})).save()
        )
    else:
        messages.select("value").write.mode("overwrite").text(target)
