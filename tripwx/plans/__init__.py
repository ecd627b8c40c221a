"""Jobs: each builds one result from an input folder as a lazy DataFrame."""
