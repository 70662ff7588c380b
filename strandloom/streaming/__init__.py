"""Streaming jobs that update stored tables as files arrive and resume from their checkpoints after a restart."""
