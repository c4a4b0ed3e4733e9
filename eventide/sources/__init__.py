"""Readers, decoders and writers for the raw inputs and the result sinks."""
