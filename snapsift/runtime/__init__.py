"""What every job needs from its surroundings: the session, storage, scratch space and manifests."""
