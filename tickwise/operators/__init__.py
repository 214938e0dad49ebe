"""DataFrame operators over typed ticks, topic records and feed frames."""
