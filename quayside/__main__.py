from quayside.cli import main

raise SystemExit(main())
