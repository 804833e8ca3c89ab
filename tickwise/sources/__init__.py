"""Readers and writers: the message log, websocket frames, dimensions and serving tables."""
