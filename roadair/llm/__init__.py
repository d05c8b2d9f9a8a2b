"""Text corpus preprocessing for language model training.

| Module | Purpose |
| --- | --- |
| `urls` | Filter URLs using rules and gradient-boosted trees |
| `main_text` | Extract a web page's main content as a maximum-scoring subsequence |
| `language` | Classify the language family, then the language, with linear SVMs |
| `quality` | Reject documents outside their language's Kneser-Ney perplexity range |
| `toxicity` | Tag toxic spans with a conditional random field |
| `substrings` | Remove duplicate substrings found by merging Burrows-Wheeler transforms |
| `near_duplicates` | Cluster near duplicates with an inverted-index join on MinHash values |
| `decontamination` | Detect benchmark passages with a prefix-filtered set similarity join |
| `mixing` | Resample sources to target weights using Pareto order sampling |
| `token_shards` | Write token IDs to fixed-stride shards in a keyed training order |

`queries` applies each module to the input tables, and `model_store` persists the fitted models.
The rest of the library does not depend on this package.
"""

from roadair.session import register_module_by_value

register_module_by_value(__name__)
