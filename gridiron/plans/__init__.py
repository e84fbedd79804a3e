"""Each table and job of the pipeline as a function of a session and a source folder."""
