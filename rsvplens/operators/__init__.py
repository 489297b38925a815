"""DataFrame-to-DataFrame operators; stateless ones serve batch and streaming input alike."""
