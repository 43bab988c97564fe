"""Build sources and sinks from address strings, such as command-line arguments."""

from __future__ import annotations

from urllib.parse import parse_qsl, urlsplit

from tickloom.defaults import COLLECTION_PREFIX
from tickloom.sources.base import Topic
from tickloom.sources.documents import DocumentFolder, DocumentStore, MongoCollections
from tickloom.sources.topics import JsonLinesTopic, KafkaTopic, TopicFolder


def topic_at(address: str) -> Topic:
    """Parse ``kafka://host:port,.../topic?option=value``, ``lines:FOLDER`` (JSON Lines) or a Parquet folder path."""
    if address.startswith("lines:"):
        return JsonLinesTopic(address.removeprefix("lines:"))
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return TopicFolder(address)
    if not parts.netloc or not parts.path.strip("/"):
        raise ValueError("a Kafka address needs servers and a topic")
    return KafkaTopic(parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query)))


def store_at(address: str) -> DocumentStore:
    """Parse ``mongodb://host:port/database`` or a folder path. A trailing ``#prefix`` sets the collection prefix."""
    address, _, prefix = address.partition("#")
    parts = urlsplit(address)
    if parts.scheme not in ("mongodb", "mongodb+srv"):
        return DocumentFolder(address, prefix or COLLECTION_PREFIX)
    if not parts.path.strip("/"):
        raise ValueError("a MongoDB address needs a database")
    return MongoCollections(
        address, parts.path.strip("/"), prefix=prefix or COLLECTION_PREFIX
    )
