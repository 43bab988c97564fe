"""Job sources and sinks: topics, document stores, folders and tables."""

from tickloom.sources.base import Console, Sink, Topic
from tickloom.sources.documents import DocumentFolder, DocumentStore, MongoCollections
from tickloom.sources.folders import Folder, read_table
from tickloom.sources.topics import JsonLinesTopic, KafkaTopic, TopicFolder
from tickloom.sources.versioned import VersionedTable, last_write_wins

__all__ = [
    "Console",
    "DocumentFolder",
    "DocumentStore",
    "Folder",
    "JsonLinesTopic",
    "KafkaTopic",
    "MongoCollections",
    "Sink",
    "Topic",
    "TopicFolder",
    "VersionedTable",
    "last_write_wins",
    "read_table",
]
