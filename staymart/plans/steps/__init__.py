"""Individual load steps, for tracing an unexpected value back to the step that produced it."""
