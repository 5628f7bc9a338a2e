"""Readers for stored feeds, text directories, sockets and Kafka topics."""
