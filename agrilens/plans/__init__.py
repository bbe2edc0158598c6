"""Jobs over a source folder and the multi-stage refresh plans."""
