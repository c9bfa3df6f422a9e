"""Column functions: payload decoding and encoding, event times, Protobuf."""
