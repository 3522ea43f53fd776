"""Code repository analytics: languages, owners and stars."""
